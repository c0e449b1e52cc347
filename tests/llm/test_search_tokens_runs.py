"""Ranked search, token counts and periodic runs against plain versions, on small invented texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm import ranking, runs, tokens

SCHEMA = "doc_id long, text string, score string, n_bytes string, runs string, rank string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, texts):
    """Other columns have names that the operators use for their results."""
    return spark.createDataFrame([(i, text, "a", "b", "c", "d") for i, text in enumerate(texts)], SCHEMA).repartition(4)


def scored(docs, item, best=10):
    """All of the definition of a score, one document at a time."""
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                            re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    rows = []
    for i, counts in counted:
        score, norm = 0, 25 + 75 * sum(counts.values()) * n_docs // total
        for term, times in terms(item).items():
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counted) + 1)))
            score += times * weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * norm))
        if score > 0:
            rows.append((-score, i))
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(rows)[:best])]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BATCH", 7)
    rng = random.Random(4)
    words = ["The", "tree", "É", "naïve", "x-1", "end.", "漢字", "K"] + [f"w{i}" for i in range(60)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    copy, long = make(40), make(30_000)
    texts = [None, "", " \n?! ", "the", copy, long] + [make(rng.randrange(1, 80)) for _ in range(150)] + [copy] * 30
    items = [("a", copy), ("b", None), ("c", "..."), ("d", "never seen"), ("e", "the the TREE"), ("e", "the the TREE"), (None, "naïve")]
    items += [(f"i{i}", make(12)) for i in range(20)]
    found = ranking.search_documents(table(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = sorted(map(tuple, found.collect()), key=str)
    docs = list(enumerate(texts))
    assert rows == sorted(((item, *row) for item, text in set(items) for row in scored(docs, text)), key=str)


def test_bounds_from_few_cells_lose_nothing():
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(50)).encode() for _ in range(200)]
    queries = ranking.Queries.of(texts[:9])
    holding = [sum(term in text.split() for text in texts) for term in queries.terms]
    corpus = ranking.Corpus(len(texts), 50 * len(texts), ranking.np.array(holding))
    found = []
    for cells in (4, 1 << 16):
        searcher = ranking.Searcher(queries, corpus, 5, cells)
        for start in range(0, 200, 50):
            searcher.add(ranking.np.arange(start, start + 50), texts[start:start + 50])
        found.append([(scores.tolist(), ids.tolist()) for scores, ids in zip(searcher.scores, searcher.ids)])
    assert found[0] == found[1] and all(ids[0] == at for at, (_, ids) in enumerate(found[0]))


def test_search_of_nothing_and_documents_without_ids(spark):
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert ranking.search_documents(table(spark, []), items).count() == 0
    assert ranking.search_documents(table(spark, ["one"]), items.limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "one"), (7, "one"), (7, "one")], "doc_id long, text string")
    rows = ranking.search_documents(docs, items).orderBy("rank").collect()
    assert [row["doc_id"] for row in rows] == [7, 7, None] and len({row["score"] for row in rows}) == 1


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(8)
    parts = ["a", "b", "'", "'re", "'ll", "'v", "l", " ", "  ", "\n", "\t", " ", "\x1c", "é", "漢字", "🙂", "<|endoftext|>",
             "<|endof", "!", "?!", "0", "12", "the", "ing", "aaaa", "-----", " house", " naïve"]
    return [None, "", " ", "\n\n"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 15))) for _ in range(400)]


def test_every_prefix_has_the_tokens_of_the_library(spark, odd_texts):
    library = Tokenizer.from_file(VOCABULARY)
    rows = {row["doc_id"]: row for row in tokens.count_prefixes(table(spark, odd_texts), VOCABULARY).collect()}
    for i, text in enumerate(odd_texts):
        text = text or ""
        expected = [len(e.ids) for e in library.encode_batch([text[:n + 1] for n in range(len(text))], add_special_tokens=False)]
        assert rows[i]["prefix_tokens"] == expected, text
        assert rows[i]["n_bytes"] == len(text.encode())


def test_budgets_are_answered_from_the_counts(spark, odd_texts):
    long = "x".join(filter(None, odd_texts)) * 20
    counted = tokens.count_prefixes(table(spark, ["A cat sat on the mat, didn't it?", None, long]), VOCABULARY)
    counts = F.col("prefix_tokens")
    rows = counted.orderBy("doc_id").select(
        tokens.tokens_of(counts).alias("all"), tokens.tokens_of(counts, F.lit(5)).alias("five"),
        tokens.fitting_characters(counts, F.lit(3)).alias("fits")).collect()
    library = Tokenizer.from_file(VOCABULARY)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    assert tuple(rows[0]) == (size("A cat sat on the mat, didn't it?"), 2, len("A cat sat"))
    assert tuple(rows[1]) == (0, 0, 0)
    assert rows[2]["all"] == size(long)
    assert tokens.count_prefixes(table(spark, []), VOCABULARY).count() == 0


def every_run(words, least_words, least_repeats):
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            piece = words[at:end]
            shorter = any(piece[p:] == piece[:-p] for p in range(1, period))
            if len(piece) >= max(least_words, least_repeats * period) and not shorter:
                found.append((at, len(piece), period))
            at = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_over_all_periods(spark):
    rng, texts = random.Random(9), [None, "", " \n", "one"]
    for _ in range(300):
        words = [f"w{rng.randrange(rng.choice([2, 3, 30]))}" for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.randrange(3)):
            start, period = rng.randrange(len(words)), rng.randrange(1, 12)
            for i in range(start + period, min(len(words), start + rng.randrange(10, 70))):
                words[i] = words[i - period]
        texts.append("\t".join(words))
    texts.append("a b " * 30_000)
    seen = 0
    for row in runs.find_runs(table(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        expected = every_run(words, 24, 3) if len(words) < 1000 else [(0, 30_000, 1)]
        assert list(map(tuple, row["runs"])) == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed_text"] == " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row["n_words"] == len(words)
        seen += len(expected)
    assert seen > 50
    assert runs.find_runs(table(spark, [])).count() == 0


@pytest.mark.parametrize("limits", [(4, 2), (9, 4), (5, 3)])
def test_runs_for_other_limits(limits):
    rng = random.Random(10)
    for _ in range(300):
        words = [b"%d" % rng.randrange(3) for _ in range(rng.randrange(60))]
        assert runs.text_runs(words, *limits) == every_run(words, *limits)
