"""Removal of passages that an earlier document already holds, with a count-min prefilter.

Every window of consecutive words is represented in a sketch by its anchor, the half-length piece inside it
with the smallest hash. Equal windows have equal anchors, and neighbouring windows mostly share one, so the
sketch takes few entries while its estimates are never below a window's true count. Sketches of the
partitions are merged by addition. A second pass over the texts groups, exactly, only windows whose estimate
says "repeated".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
SKETCH_ROWS = 2
#: Counters of a sketch row. The merged sketch is one bit per counter, 32 MB in all, at any input size.
SKETCH_WIDTH = 1 << 27
BITMAP_BITS = 1 << 15
#: Texts are hashed together up to about so many words, as each array operation costs as much as some hundred words.
WORDS_AT_ONCE = 1 << 15


def split_words(text: str | None) -> list[bytes]:
    """Words: runs of bytes other than space and the control characters 9 to 13."""
    return (text or "").encode("utf-8", "replace").split()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _rolling(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values: a polynomial in ``base`` modulo 2^64."""
    powers = np.full(len(hashes) + 1, base, np.uint64)
    powers[0] = 1
    inverse = np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:-1], dtype=np.uint64)])
    return _mixed((sums[size:] - sums[:-size]) * np.cumprod(inverse)[:len(hashes) - size + 1])


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span * 2 <= size:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = size - span
    return np.minimum(values[:len(values) - rest], values[rest:])


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchors_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """The anchor of every window of ``size`` words."""
    half = max(1, size // 2)
    return _sliding_min(_rolling(hashes, half, BASE), size - half + 1)


def sketch_cells(anchors: np.ndarray) -> np.ndarray:
    """Counters of the anchors, one line per sketch row, numbered through all rows."""
    return np.stack([((anchors >> np.uint64(32 * row)) % np.uint64(SKETCH_WIDTH)).astype(np.int64) + row * SKETCH_WIDTH
                     for row in range(SKETCH_ROWS)])


def _windows(texts: pd.Series, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of several texts at a time: the hashes of all their words, and of each window the number of its text,
    the place of its first word among the hashes and in its text, and its anchor. None reaches into another text."""
    words, lengths = [], []
    for end, text in enumerate(texts, 1):
        before = len(words)
        words += split_words(text)
        lengths.append(len(words) - before)
        if len(words) >= WORDS_AT_ONCE or end == len(texts):
            if len(words) >= size:
                hashes = word_hashes(words)
                text_of = np.repeat(np.arange(end - len(lengths), end), lengths)
                starts = np.flatnonzero(text_of[:len(text_of) - size + 1] == text_of[size - 1:])
                begins = np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield hashes, text_of[starts], starts, starts - begins[starts], anchors_of(hashes, size)[starts]
            words, lengths = [], []


def _changes(text_of: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """True where the text or the anchor is another than that of the window before."""
    changed = np.ones(len(anchors), bool)
    changed[1:] = (text_of[1:] != text_of[:-1]) | (anchors[1:] != anchors[:-1])
    return changed


def _sketches(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Partial sketches: how many documents of a batch touch a counter."""
    for batch in batches:
        found = []
        for _, text_of, _, _, anchors in _windows(batch["text"], size):
            new = _changes(text_of, anchors)
            text_of, anchors = text_of[new], anchors[new]
            order = np.lexsort((anchors, text_of))
            text_of, anchors = text_of[order], anchors[order]
            found.append(anchors[_changes(text_of, anchors)])
        if found:
            cells, counts = np.unique(sketch_cells(np.concatenate(found)), return_counts=True)
            yield pd.DataFrame({"cell": cells, "n": np.minimum(counts, 2).astype(np.int8)})


def repeated_cells(docs: DataFrame, size: int) -> np.ndarray:
    """The merged sketch of ``docs`` as a bitmap: a bit is set if its counter reached two."""
    cells = docs.select("text").mapInPandas(partial(_sketches, size=size), "cell long, n byte")
    repeated = cells.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    maps = repeated.groupBy(F.shiftright("cell", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("cell").bitwiseAND(BITMAP_BITS - 1)).alias("bits"))
    merged = np.zeros((SKETCH_ROWS * SKETCH_WIDTH // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        merged[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return merged.reshape(-1)


def _estimated_windows(batches: Iterator[pd.DataFrame], size: int, sketch) -> Iterator[pd.DataFrame]:
    """Windows that the sketch takes for repeated, by two independent hashes."""
    bits = sketch.value
    for batch in batches:
        ids, parts = batch["doc_id"].to_numpy(), []
        for hashes, text_of, starts, places, anchors in _windows(batch["text"], size):
            # Neighbouring windows mostly share their anchor, which is then looked up once.
            new = _changes(text_of, anchors)
            cells = sketch_cells(anchors[new])
            repeated = ((bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=0)
            hits = np.flatnonzero(repeated[np.cumsum(new) - 1])
            if len(hits):
                windows = _rolling(hashes, size, BASE + 2)[starts[hits]]
                parts.append(pd.DataFrame({"anchor": anchors[hits].view(np.int64), "window": windows.view(np.int64),
                                           "doc_id": ids[text_of[hits]], "at": places[hits].astype(np.int32)}))
        if parts:
            yield pd.concat(parts)


def _cut(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [_without(split_words(text), at, size) for text, at in zip(batch["text"], batch["starts"])]
        cut = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
        yield pd.concat([batch["doc_id"], cut], axis=1)


def _without(words: list[bytes], starts: np.ndarray | None, size: int) -> tuple[int, int, str]:
    total = len(words)
    if starts is not None and len(starts):
        edges = np.zeros(total + 1, np.int64)
        starts = np.unique(starts)
        edges[starts] += 1
        np.subtract.at(edges, np.minimum(starts + size, total), 1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:total] == 0)]
    return total, total - len(words), b" ".join(words).decode()


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word inside a window of ``size`` words that also starts in a document of smaller id.

    ``docs`` has ``doc_id`` and ``text``; a text without an id is kept whole and is no one's predecessor.
    Windows are judged on the input, not on what is left of it. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the kept words joined by one blank. A null text has no words; equal
    rows get equal results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size))
    windows = docs.where("doc_id is not null").mapInPandas(
        partial(_estimated_windows, size=size, sketch=sketch), "anchor long, window long, doc_id long, at int")
    firsts = (
        windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.count("*").alias("times"))
        .where("times > 1").drop("times")
    )
    starts = (
        windows.join(firsts, ["anchor", "window"]).where("doc_id > first")
        .groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set("at").alias("starts"))
    )
    joined = docs.join(starts, F.col("doc_id") == F.col("cut_id"), "left")
    # Ids travel as text: pandas would turn whole numbers next to a null into inexact ones.
    cut = joined.select(F.col("doc_id").cast("string"), "text", "starts").mapInPandas(
        partial(_cut, size=size), "doc_id string, n_words long, n_removed long, kept_text string")
    return cut.withColumn("doc_id", F.col("doc_id").cast("long"))
