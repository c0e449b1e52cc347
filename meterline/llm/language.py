"""Language identification by cross-parsing entropy.

A text is cut into phrases, each the longest piece that occurs somewhere in a language's sample. Text in
the sample's language needs few, long phrases. The language whose sample needs the fewest phrases, each
weighted by the cost of a pointer into its sample, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP = 1
BLOCK = 512
CHUNK_CHARS = 2_000_000


class Steps:
    """Suffix automaton of a coded sample as a hash table, so that its size depends on the sample's length alone
    and not on the number of letters. A step that the automaton lacks starts a new phrase at its root."""

    def __init__(self, codes: np.ndarray, width: int):
        edges = _automaton(codes)
        self.width, self.root = width, np.zeros(width, np.int32)
        self.root[list(edges[0])] = list(edges[0].values())
        keys = np.array([state * width + code for state, out in enumerate(edges) for code in out], np.int64)
        targets = np.array([target for out in edges for target in out.values()], np.int32)
        self.bits = max(1, int(2 * len(keys)).bit_length())
        self.keys, self.targets = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int32)
        slots = self._slots(keys)
        while len(keys):
            # Of the keys that want a free slot the first gets it, the others try the next one.
            wanted = np.flatnonzero(self.keys[slots] < 0)
            _, first = np.unique(slots[wanted], return_index=True)
            placed = wanted[first]
            self.keys[slots[placed]], self.targets[slots[placed]] = keys[placed], targets[placed]
            left = np.delete(np.arange(len(keys)), placed)
            keys, targets, slots = keys[left], targets[left], (slots[left] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def take(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and which of them start a new phrase."""
        keys = states * self.width + codes
        slots = self._slots(keys)
        found = self.keys[slots]
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found[open_] = self.keys[slots[open_]]
            open_ = open_[(found[open_] != keys[open_]) & (found[open_] >= 0)]
        new = found < 0
        return np.where(new, self.root[codes], self.targets[slots]), new


@dataclass
class Parser:
    """Longest-match tables of all languages.

    ``symbols`` maps a code point to its symbol: 0 for letters that no sample has, 1 for anything but a letter,
    and one more for every letter of the samples.
    """

    languages: list[str]
    symbols: np.ndarray
    steps: list[Steps]
    costs: np.ndarray

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrase counts, one row per text and one column per language.

        Phrases do not cross the edges of blocks of ``BLOCK`` symbols, so that all blocks of all texts
        advance together.
        """
        coded = [self._code(text) for text in texts]
        blocks = np.array([-(-len(c) // BLOCK) for c in coded])
        grid = np.full((blocks.sum(), BLOCK), -1, np.int32)
        flat, ends = grid.reshape(-1), np.cumsum(blocks) * BLOCK
        for codes, end, n in zip(coded, ends, blocks):
            flat[end - n * BLOCK:end - n * BLOCK + len(codes)] = codes
        lengths = (grid >= 0).sum(axis=1)
        order = np.argsort(-lengths, kind="stable")
        columns, alive = np.ascontiguousarray(grid[order].T), np.searchsorted(-lengths[order], -np.arange(BLOCK))
        owner = np.repeat(np.arange(len(texts)), blocks)[order]
        counts = np.empty((len(texts), len(self.languages)))
        for k, steps in enumerate(self.steps):
            state, found = np.zeros(len(order), np.int64), np.ones(len(order), np.int64)
            for column, n in zip(columns, alive):
                if not n:
                    break
                state[:n], new = steps.take(state[:n], column[:n])
                found[:n] += new
            counts[:, k] = np.bincount(owner, found, len(texts))
        return counts * self.costs

    def _code(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        codes = self.symbols[points]
        return codes[(codes != GAP) | (np.concatenate([[0], codes[:-1]]) != GAP)] if len(codes) else codes


def _automaton(codes: np.ndarray) -> list[dict[int, int]]:
    """Suffix automaton of a coded sample: the next state of every state, from the root, by symbol."""
    edges, link, length, last = [{}], [-1], [0], 0
    for code in codes.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in edges[at]:
            edges[at][code] = new
            at = link[at]
        if at >= 0:
            target = edges[at][code]
            if length[target] != length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at].get(code) == target:
                    edges[at][code] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return edges


def train(samples: dict[str, list[str]], sample_chars: int = 60_000) -> Parser:
    """Build the tables from sample texts of each language, the first ``sample_chars`` characters of them.

    Every letter of the samples gets a symbol of its own, whatever the script.
    """
    chosen = {language: " ".join(texts)[:sample_chars] for language, texts in samples.items()}
    letters = sorted({c.lower() for text in chosen.values() for c in text if c.isalpha()})
    code = {c: i + 2 for i, c in enumerate(letters)}
    symbols = np.array([code.get(c.lower(), 0) if (c := chr(i)).isalpha() else GAP for i in range(0x110000)], np.int32)
    parser = Parser(sorted(chosen), symbols, [], np.empty(0))
    coded = [parser._code(chosen[language]) for language in parser.languages]
    parser.steps = [Steps(c, len(letters) + 2) for c in coded]
    parser.costs = np.array([math.log2(len(c) + 2) for c in coded])
    return parser


def language_samples(labelled: DataFrame, texts_per_language: int = 100, sample_chars: int = 60_000) -> dict[str, list[str]]:
    """A bounded sample of different texts for every language of ``labelled`` (``text``, ``lang``).

    Texts are drawn by their hash, so neither their order nor the number of their copies matters. Rows
    without a language or without a letter are left out. No more texts are drawn once they have ``sample_chars``
    characters, and none is longer than that, so the driver receives at most twice as many per language.
    """
    known = labelled.where("lang is not null").where(F.col("text").rlike("\\p{L}"))
    known = known.select("lang", "text", F.xxhash64("text").alias("draw"))
    order = Window.partitionBy("lang").orderBy("draw")
    drawn = known.select("lang", "draw", F.length("text").alias("n")).distinct().withColumn("turn", F.row_number().over(order))
    drawn = drawn.where(F.col("turn") <= texts_per_language).withColumn("before", F.sum("n").over(order) - F.col("n"))
    drawn = drawn.where(F.col("before") < sample_chars).select("lang", "draw")
    cut = F.left("text", F.lit(sample_chars))
    rows = known.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(F.first(cut).alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["draw"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


def detect_language(text: Column, parser: Parser, spark) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``score`` is 1 for the only possible language and falls towards 0 as the best two get closer.
    Texts that are null or have no letter give ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(parser)

    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([_judge(shared.value, part) for part in _parts(texts)] or [_judge(shared.value, [])])

    return detect(F.when(text.rlike("\\p{L}"), text))


def _parts(texts: pd.Series) -> Iterator[list[str | None]]:
    """Consecutive texts of a bounded total length; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text or "") > CHUNK_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def _judge(parser: Parser, texts: list[str | None]) -> pd.DataFrame:
    found = pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
    given = [i for i, text in enumerate(texts) if text]
    if given and parser.languages:
        counts = parser.phrases([texts[i] for i in given])
        best = np.sort(counts, axis=1)
        found.loc[given, "lang"] = np.array(parser.languages, object)[counts.argmin(axis=1)]
        found.loc[given, "score"] = 1 - best[:, 0] / best[:, 1] if len(parser.languages) > 1 else 1.0
    return found


def identify_languages(docs: DataFrame, labelled: DataFrame, texts_per_language: int = 100,
                       sample_chars: int = 60_000) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``lang_pred`` and ``score``, learnt from ``labelled``.

    Without any labelled text every document is ``und``. A tie goes to the language first in the alphabet. Rows may
    repeat; equal texts get equal results.
    """
    parser = train(language_samples(labelled, texts_per_language, sample_chars), sample_chars)
    found = docs.select("doc_id", detect_language(F.col("text"), parser, docs.sparkSession).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
