"""Ranked lexical search of many documents for a batch of queries, with hashed max-sketches.

The impact of a term in a document grows with its occurrences and shrinks with the document's length. A sketch
folds the impacts of a document into few cells, each the largest impact of the terms that hash to it. Looking up
a query's terms there never gives less than its true score, so documents are scored exactly in order of that
bound, until the bound falls below the worst of the best scores found so far. Terms that no query of the batch has
cannot add to a score and are left out of the sketches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 2048
#: Documents whose bounds are held at once, and how many of them are scored exactly before looking at the bounds again.
DOCUMENTS, STEP = 1024, 32
#: Queries whose terms and weights go to every task together.
BATCH = 1000
#: Term bytes: letters, digits and all of UTF-8 beyond ASCII. A-Z become a-z, everything else ends a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
NO_ID = 2 ** 63 - 1


def terms_in(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """Different terms of a batch of queries, and per query the numbers of its terms with their occurrences."""

    terms: dict[bytes, int]
    counts: list[Counter]

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Queries:
        terms: dict[bytes, int] = {}
        return cls(terms, [Counter(terms.setdefault(term, len(terms)) for term in terms_in(text)) for text in texts])


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms, and in how many documents each query term occurs."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in self.holding],
                        np.int64)


def measure(docs: DataFrame, queries: Queries) -> Corpus:
    """Count over all ``docs`` (``text`` as binary) what the scores need."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, found = shared.value, Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = terms_in(text)
                if words:
                    found[-1] += 1
                    found[-2] += len(words)
                    found.update(terms[word] for word in terms.keys() & set(words))
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    totals = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row["term"]: row["n"] for row in totals}
    return Corpus(found.get(-1, 0), found.get(-2, 0), np.array([found.get(i, 0) for i in range(len(queries.terms))]))


class Searcher:
    """Keeps the ``best`` documents of every query over the batches of one task."""

    def __init__(self, queries: Queries, corpus: Corpus, best: int, cells: int = CELLS):
        self.terms, self.corpus, self.best, self.cells = queries.terms, corpus, best, cells
        weights = corpus.weights()
        self.queries = []
        self.cell_of = np.array([xxhash.xxh64_intdigest(term) % cells for term in queries.terms], np.int64)
        self.lookup = np.zeros((cells, len(queries.counts)))
        for at, counts in enumerate(queries.counts):
            codes = np.fromiter(counts, np.int64, len(counts))
            each = weights[codes] * np.fromiter(counts.values(), np.int64, len(counts))
            self.queries.append((codes, each))
            np.add.at(self.lookup[:, at], self.cell_of[codes], each)
        self.scores = [np.empty(0, np.int64) for _ in self.queries]
        self.ids = [np.empty(0, np.int64) for _ in self.queries]

    def add(self, ids: np.ndarray, texts: list[bytes | None]) -> None:
        """Search up to ``DOCUMENTS`` texts."""
        lengths, keys = np.zeros(len(texts), np.int64), []
        for at, text in enumerate(texts):
            words = terms_in(text)
            lengths[at] = len(words)
            keys.append(np.array([self.terms[w] for w in words if w in self.terms], np.int64) + at * len(self.terms))
        postings, occurrences = np.unique(np.concatenate(keys), return_counts=True)
        if not len(postings):
            return
        doc, term = np.divmod(postings, len(self.terms))
        norm = 25 + 75 * lengths * self.corpus.documents // self.corpus.length
        impacts = 1_000_000_000 * occurrences // (1000 * occurrences + 8 * norm[doc])
        sketches = np.zeros((len(texts), self.cells))
        np.maximum.at(sketches, (doc, self.cell_of[term]), impacts)
        # Whole numbers below 2^53 are exact as doubles, sums and products included.
        bounds = sketches @ self.lookup
        for query in np.flatnonzero(bounds.any(axis=0)):
            self._search(query, bounds[:, query], ids, postings, impacts)

    def _search(self, query: int, bounds: np.ndarray, ids: np.ndarray, postings: np.ndarray, impacts: np.ndarray) -> None:
        codes, weights = self.queries[query]
        open_ = np.flatnonzero(bounds >= max(1, self._least(query)))
        open_ = open_[np.argsort(-bounds[open_], kind="stable")]
        for start in range(0, len(open_), STEP):
            docs = open_[start:start + STEP]
            if bounds[docs[0]] < self._least(query):
                break
            wanted = docs[:, None] * len(self.terms) + codes
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            scores = (np.where(postings[at] == wanted, impacts[at], 0) * weights).sum(axis=1)
            scores = np.concatenate([self.scores[query], scores])
            found = np.concatenate([self.ids[query], ids[docs]])
            order = np.lexsort((found, -scores))[:self.best]
            order = order[scores[order] > 0]
            self.scores[query], self.ids[query] = scores[order], found[order]

    def _least(self, query: int) -> int:
        """The score that a document must reach to be among the best."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.best else 0


def _best_rows(found: DataFrame, best: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_batch(docs: DataFrame, items: list, best: int) -> DataFrame:
    spark = docs.sparkSession
    queries = Queries.of([item["text"] for item in items])
    shared = spark.sparkContext.broadcast((queries, measure(docs, queries)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shared.value, best)
        for batch in batches:
            ids, texts = batch["doc_id"].fill_null(NO_ID).to_numpy(), batch["text"]
            for start in range(0, len(ids), DOCUMENTS):
                searcher.add(ids[start:start + DOCUMENTS], texts.slice(start, DOCUMENTS).to_pylist())
        for query, (scores, ids) in enumerate(zip(searcher.scores, searcher.ids)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), query)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                ["query", "doc_id", "score"])

    found = docs.mapInArrow(search, "query long, doc_id long, score long")
    # Tasks are merged in groups first, so that no task receives the best rows of all of them.
    merged = _best_rows(found.withColumn("part", F.spark_partition_id() % 256), best, "query", "part")
    return _best_rows(merged.drop("part"), best, "query")


def search_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of ``docs`` (``doc_id``, ``text``) for every row of ``items`` (``item_id``, ``text``).

    Terms are runs of letters, digits and non-ASCII characters; only A-Z count as their lower case. Scores add up,
    over an item's terms with their repeats, the term's weight times its impact in the document, in whole numbers.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores above 0. Equal scores rank by
    ``doc_id``, those without an id last. Null and empty texts have no terms, find nothing and are not found. Equal
    items count once; different texts under one ``item_id`` are ranked separately. Repeated documents are each
    found. Items are searched in batches of some ``BATCH``, each in one pass over the documents after one that
    counts; their texts pass through the driver.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = items.select("item_id", F.col("text").cast("binary")).where("text is not null").distinct()
    parts = max(1, math.ceil(items.count() / BATCH))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    results = []
    for number in range(parts):
        batch = items.where(part == number).collect()
        names = docs.sparkSession.createDataFrame([(at, item["item_id"]) for at, item in enumerate(batch)],
                                                  items.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        results.append(_search_batch(docs, batch, best).join(names, "query").select("item_id", "rank", "doc_id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
