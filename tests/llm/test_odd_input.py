"""Clashing column names, other scripts and hash collisions, on texts made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from meterline.llm import contamination, language, line_rules, mixing, site_spread

NAMES = ["pass", "block", "place", "items", "n_hit", "n_terms", "near_items", "lines_removed"]


@pytest.fixture(scope="module")
def clashing(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    return docs.withColumns({name: F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")) for name in NAMES})


def same_columns(found, docs):
    assert found.columns[:len(docs.columns)] == docs.columns
    assert found.where(" or ".join(f"`{name}` != concat('{name} of ', doc_id)" for name in NAMES)).count() == 0


def test_operators_leave_clashing_columns_alone(spark, sf0001, clashing):
    items = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet"))
    mixed = mixing.mix_sources(clashing)
    same_columns(mixed, clashing)
    assert mixed.columns[-3:] == ["pass_", "block_", "place_"] and mixed.count() > 0
    found = contamination.find_contamination(clashing, items)
    same_columns(found, clashing)
    assert found.where("n_hit_ > 0").count() > 0
    same_columns(site_spread.remove_boilerplate(clashing), clashing)


def test_stages_leave_clashing_columns_alone(spark, sf0001, clashing):
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, clashing, sf0001)
        same_columns(found, clashing)
        assert found.count() > 0 and (name == "source mixing" or found.columns == clashing.columns)


def test_languages_with_many_letters_are_told_apart():
    """Two languages that share thousands of Han characters, Hangul, and two rare scripts."""
    rng = random.Random(7)
    letters = {"han-a": range(0x4E00, 0x5A00), "han-b": range(0x4E00, 0x5A00), "hangul": range(0xAC00, 0xB800),
               "cherokee": range(0x13A0, 0x13F0), "gothic": range(0x10330, 0x10346)}
    words = {name: ["".join(chr(rng.choice(points)) for _ in range(rng.randrange(1, 4))) for _ in range(2000)] for name, points in letters.items()}
    make = lambda name, n: "".join(rng.choice(words[name]) + rng.choice(["", " ", "。"]) for _ in range(n))
    parser = language.train({name: [make(name, 900) for _ in range(20)] for name in letters})
    texts = [(name, make(name, 60)) for name in letters for _ in range(10)]
    found = parser.phrases([text for _, text in texts]).argmin(axis=1)
    assert [parser.languages[k] for k in found] == [name for name, _ in texts]
    assert all(steps.keys.nbytes + steps.targets.nbytes < 8e6 for steps in parser.steps)


def test_repeated_words_are_right_when_hashes_collide(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghij") for _ in range(n)) for n in (0, 2, 3, 40, 300, 900)]
    split = spark.createDataFrame([(text,) for text in texts], "text string").select("text", F.filter(F.split("text", " "), lambda x: x != "").alias("words"))
    low = F.lit(2 ** 60 - 1)  # leaves three bits of hash
    rows = split.withColumn("windows", line_rules.word_windows(F.col("words"), low)).select(
        "text", line_rules.repeated_words(F.col("words"), F.col("windows"), low).alias("n")).collect()
    for text, n in rows:
        words = re.findall(r"\S+", text)
        often = Counter(zip(words, words[1:], words[2:]))
        assert n == len({at + k for at, t in enumerate(zip(words, words[1:], words[2:])) if often[t] > 1 for k in range(3)})
