"""Learnt corpus operators on held-out rows, and the whole pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import language, quality, queries


def test_phrases_are_longest_matches():
    """Against a direct search in the sample: the parse restarts only where no longer piece occurs."""
    rng = random.Random(2)
    make = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    samples = {"one": [make(400, "abcd ")], "two": [make(400, "cdefé ")]}
    parser = language.train(samples)
    texts = [make(n, "abcdefé z") for n in (1, 5, 60, 500)]
    counts = parser.phrases(texts) / parser.costs
    for text, row in zip(texts, counts):
        codes = parser._code(text)
        for k, name in enumerate(parser.languages):
            sample = parser._code(samples[name][0]).tolist()
            pieces = {tuple(sample[i:i + n]) for n in range(1, 30) for i in range(len(sample) - n + 1)}
            found, piece = 1, ()
            for code in codes.tolist():
                if (*piece, code) in pieces:
                    piece = (*piece, code)
                else:
                    found, piece = found + 1, (code,) if (code,) in pieces else ()
            assert row[k] == found


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() == docs.count() and right > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (4, "the tree"), (5, "щ")], "doc_id long, text string")
    labelled = spark.createDataFrame([("the old tree", "en"), ("der alte Baum", "de"), ("x", None), (None, "fr")], "text string, lang string")
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, labelled).collect()}
    assert [rows[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"] and rows[5]["lang_pred"] in ("en", "de")
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang_pred"] for r in language.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), labelled).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    found = queries.document_quality(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = found.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert found.where("score is null or score < 0 or score > 1").count() == 0


def test_discriminant_equals_gaussian_densities(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), (rng.normal(size=quality.STATISTICS) * (1 + k) + k).tolist()) for k in rng.integers(0, 2, 400)]
    model = quality._fit(spark.createDataFrame(rows, "quality int, x array<double>"), 0.1)
    x, densities = rng.normal(size=quality.STATISTICS), []
    for k in (0, 1):
        own = np.array([r for q, r in rows if q == k])
        spread = np.cov(own.T, bias=True)
        spread = 0.9 * spread + 0.1 * np.diag(np.diag(spread)) + 1e-6 * np.eye(len(spread))
        apart = x - own.mean(axis=0)
        densities.append((len(own) + 1) * np.exp(-apart @ np.linalg.solve(spread, apart) / 2) / np.sqrt(np.linalg.det(spread)))
    assert model.score(x[None])[0] == pytest.approx(densities[1] / sum(densities), rel=1e-6)


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 3), (3, "word", None)], "doc_id long, text string, quality int")
    scores = docs.select(quality.quality_score(F.col("text"), quality.fit_discriminant(docs, docs)).alias("s")).collect()
    assert [r["s"] for r in scores] == [0.5] * 3


def test_pipeline_keeps_columns_and_finishes_on_odd_tables(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.dtypes, stage(spark, docs, odd_dir).cache()
        assert docs.dtypes == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > sizes[0] / 2
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
