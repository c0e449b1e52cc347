"""Periodic runs in texts: stretches of words that repeat themselves, as looping generators and broken scrapers
leave them.

A suffix automaton of the words holds every piece of a text in a tree of suffixes. Reading the text again, each
word recolours the path from its place to the root with its own position, as the access of a link-cut tree
does. The old colours met on the way say where every suffix last ended. A suffix at least as long as the distance
to that end is a square, a piece directly followed by itself, and is extended to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from meterline.llm.passages import BASE, _rolling

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: the parent (suffix link) and longest length of every state, and the state of
    every prefix. Parents of the root are -1."""
    edges, parent, length, ends, last = [{}], [-1], [0], [], 0
    for word in words:
        new, at = len(edges), last
        edges.append({})
        length.append(length[last] + 1)
        parent.append(0)
        while at >= 0 and word not in edges[at]:
            edges[at][word] = new
            at = parent[at]
        if at >= 0:
            target = edges[at][word]
            if length[target] != length[at] + 1:
                copy = len(edges)
                edges.append(edges[target].copy())
                length.append(length[at] + 1)
                parent.append(parent[target])
                parent[target] = copy
                while at >= 0 and edges[at].get(word) == target:
                    edges[at][word] = copy
                    at = parent[at]
                target = copy
            parent[new] = target
        ends.append(new)
        last = new
    return parent, length, ends


def _heavy_paths(parent: list[int], length: list[int]) -> tuple[list[int], list[int]]:
    """Cut the tree into paths that follow the largest subtree: the top state of each state's path, and how
    many states of the path lie above it."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(parent), [-1] * len(parent)
    for state in reversed(order[1:]):
        up = parent[state]
        size[up] += size[state]
        if heavy[up] < 0 or size[state] > size[heavy[up]]:
            heavy[up] = state
    top, depth = list(range(len(parent))), [0] * len(parent)
    for state in order[1:]:
        if heavy[parent[state]] == state:
            top[state], depth[state] = top[parent[state]], depth[parent[state]] + 1
    return top, depth


def last_ends(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """For every position, each earlier end (``at``, ``before``, ``size``) at which a suffix of the text up to
    ``at`` occurred last, with the longest such suffix.

    Along a heavy path colours form a stack, newest on top, because every access colours a path from its top. So
    an access costs no more than the colours that it replaces, plus one per path.
    """
    parent, length, ends = suffix_tree(words)
    top, depth = _heavy_paths(parent, length)
    colours: dict[int, list[tuple[int, int, int]]] = {}
    for at, state in enumerate(ends):
        while state > 0:
            first, below = top[state], depth[state]
            stack = colours.setdefault(first, [])
            covered = -1
            while stack and stack[-1][0] <= below:
                covered, before, size = stack.pop()
                yield at, before, size
            if stack and covered < below:
                yield at, stack[-1][1], length[state]
            stack.append((below, at, length[state]))
            state = parent[first]


def runs_of(words: list[int], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, smallest period) in a sequence of words given as numbers."""
    found, reach = [], {}
    for at, before, size in last_ends(words):
        period = at - before
        if period > size or reach.get(period, 0) > at:
            continue
        start, end = at + 1 - size - period, at + 1
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        reach[period] = end
        if end - start >= max(least_words, least_repeats * period):
            found.append((start, end - start, period))
    return found


def _repeated_stretches(words: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches made of pieces of ``size`` words that the text holds more than once."""
    pieces = _rolling(words.astype(np.uint64) + np.uint64(1), size, BASE)
    ordered = np.argsort(pieces, kind="stable")
    same = np.flatnonzero(pieces[ordered[1:]] == pieces[ordered[:-1]])
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(ordered[np.concatenate([same, same + 1])])
    edges[starts] += 1
    edges[starts + size] -= 1
    borders = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    return zip(borders[::2].tolist(), borders[1::2].tolist())


def text_runs(words: list[bytes], least_words: int = 24, least_repeats: int = 3) -> list[tuple[int, int, int]]:
    """Runs of a text's words by start, then period.

    In a run of so many repeats every piece of ``size`` words (see below) occurs again. Only stretches made of
    repeated pieces therefore go through the automaton, each with all runs that touch it.
    """
    if len(words) < least_words:
        return []
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    size = (least_repeats - 2) * least_words // least_repeats + 1
    found = []
    for start, end in _repeated_stretches(coded, size):
        if end - start >= least_words:
            found += [(start + at, n, period) for at, n, period in
                      runs_of(coded[start:end].tolist(), least_words, least_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that repeat what a run's first period says."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def find_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """Periodic runs in every text of ``docs`` (``doc_id``, ``text``).

    Words are what stands between spaces and the control characters 9 to 13. A run is a stretch of consecutive
    words in which words one ``period`` apart are equal, that cannot be extended, and that has at least
    ``least_words`` words and ``least_repeats`` (two or more) periods. Returns per row ``doc_id``, ``n_words``,
    ``runs`` (structs of the first word's number, from 0, length and smallest period, ordered by start and
    period) and ``collapsed_text``, the words joined by one blank without those that only repeat a run's first
    period. A null text has no words. Rows may repeat; other columns are left out.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats at least twice")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or b"").split() for text in batch["text"].to_pylist()]
            runs = [text_runs(words, least_words, least_repeats) for words in texts]
            columns = [
                batch["doc_id"], pa.array(map(len, texts), pa.int64()),
                pa.array([[dict(zip(RUN.names, run)) for run in found] for found in runs], pa.list_(RUN)),
                pa.array([b" ".join(collapse(*pair)).decode() for pair in zip(texts, runs)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed_text"])

    run = StructType()
    for name in RUN.names:
        run.add(name, LongType())
    schema = docs.select("doc_id").schema.add("n_words", "long").add("runs", ArrayType(run)).add("collapsed_text", "string")
    return docs.select("doc_id", docs["text"].cast("binary").alias("text")).mapInArrow(find, schema)
