"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

A sequence of tokens is what the tokenizer would produce exactly if every two neighbours stay apart when they
are merged alone. So the tokenization of a prefix is that of a shorter prefix plus one last token, and the count
of every prefix follows from those before it. With the counts stored next to a text, questions such as "how
many tokens are its first 500 characters" or "how much of it fits 1,024 tokens" need no second encoding.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

#: Pieces of text that the tokenizer never merges across: white space with the word after it.
UNITS = regex.compile(r"\s*\S+|\s+")
BLANKS = regex.compile(r"\s*")
#: Endings that are split off as one piece only once complete.
SHORTENED = ("'re", "'ve", "'ll")
#: How byte-level vocabularies write a blank.
BLANK = "\u0120"
#: Some 200 MB of memory in a Python worker.
REMEMBERED_UNITS = 1_000_000
CHUNK_CHARS = 4_000_000


class PrefixCounter:
    """Counts tokens of all prefixes by the definition in ``config``, a byte-level BPE ``tokenizer.json``."""

    def __init__(self, config: str):
        definition = json.loads(config)
        model, split = definition["model"], definition["pre_tokenizer"] or {}
        if (model["type"], split.get("type"), split.get("use_regex", True)) != ("BPE", "ByteLevel", True) or (
                definition["normalizer"] or split["add_prefix_space"] or model.get("ignore_merges")):
            raise ValueError("only byte-level BPE without normalizer and added blank is supported")
        self.split = Tokenizer.from_str(config).pre_tokenizer.pre_tokenize_str
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {a + b: (rank, a, b) for rank, (a, b) in enumerate(pairs)}
        #: Length of the longest token by its last two characters.
        self.longest: dict[str, int] = {}
        for token in self.parts:
            self.longest[token[-2:]] = max(len(token), self.longest.get(token[-2:], 1))
        special = sorted((t["content"] for t in definition["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.units: dict[str, bytes] = {}
        self.apart, self.piece = lru_cache(1 << 18)(self._apart), lru_cache(1 << 18)(self._piece)

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of ``text[:1]``, ``text[:2]`` and so on, each as if the text ended there."""
        steps, units = [], self.units
        for unit in UNITS.findall(text):
            if unit not in units:
                if len(units) >= REMEMBERED_UNITS:
                    units.clear()
                counts = self._unit(unit)
                units[unit] = array("i", [n - before for before, n in zip([0, *counts], counts)]).tobytes()
            steps.append(units[unit])
        return np.cumsum(np.frombuffer(b"".join(steps), np.int32), dtype=np.int32)

    def _unit(self, unit: str) -> list[int]:
        special = self.special.search(unit)
        if not special:
            return self._plain(unit)
        # Until its last character a special token is ordinary text after what precedes it.
        start, end = special.span()
        counts = self._plain(unit[:end - 1])
        whole = (counts[start - 1] if start else 0) + 1
        rest = self._unit(unit[end:]) if end < len(unit) else []
        return [*counts, whole, *(whole + n for n in rest)]

    def _plain(self, unit: str) -> list[int]:
        word = unit.removeprefix(" ")
        if word.isascii() and word.isalpha():
            return self.piece(unit.replace(" ", BLANK))
        if word.isascii() and word[:-1].isalpha() and word[-1] in ".,;:!?":
            counts = self._plain(unit[:-1])
            return [*counts, counts[-1] + 1]
        counts = []
        for piece, (start, end) in self.split(unit):
            before, characters = counts[-1] if counts else 0, unit[start:end]
            found = self.piece(piece)
            if len(piece) > len(characters):
                found = [found[at - 1] for at in np.cumsum([len(c.encode()) for c in characters])]
            if characters in SHORTENED:
                found = [found[0], 2, found[2]]
            counts.extend(before + n for n in found)
        blank = BLANKS.match(unit).end()
        if 1 < blank < len(unit):
            # A text that ends in white space keeps all of it in one piece.
            counts[blank - 1] = self._plain(unit[:blank])[-1]
        return counts

    def _piece(self, piece: str) -> list[int]:
        """Counts at every byte of a piece, given as the tokenizer writes it, one character a byte."""
        parts, apart, counts, last = self.parts, self.apart, [0], [""]
        for end in range(1, len(piece) + 1):
            start, token = end - 1, piece[end - 1]
            while start and not ((start == end - 1 or token in parts) and apart(last[start], token)):
                start -= 1
                token = piece[start:end]
            counts.append(counts[start] + 1)
            last.append(token)
        return counts[1:]

    def _apart(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other stay apart.

        Their merges are undone from the last one back. At no time may the two parts that touch be a pair that
        merges before the parts around them do; of equal pairs the left one merges first.
        """
        undone = inf
        while True:
            if self.ranks.get((left, right), inf) < undone:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a and (not b or a[0] > b[0]):
                undone, left = a[0], a[2]
            elif b:
                undone, right = b[0] + 0.5, b[1]
            else:
                return True


def count_prefixes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every prefix of every text in ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` on the calling machine. Returns per row
    ``doc_id``, ``n_bytes`` (UTF-8) and ``prefix_tokens``, whose n-th entry is the number of tokens of the first
    n characters, without added begin or end tokens. Special tokens inside a text count as one. A null text
    counts as empty and has an empty array. Rows may repeat; other columns are left out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        config = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(config.value)
        for batch in batches:
            for part in _parts(batch):
                counts = [counter.prefixes(text or "") for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(ends, np.concatenate(counts))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], tokens], names)

    names = ["doc_id", "n_bytes", "prefix_tokens"]
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, sized.drop("text").schema.add("prefix_tokens", ArrayType(IntegerType())))


@lru_cache(1)
def _counter(config: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker, with what it remembers."""
    return PrefixCounter(config)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a bounded total size; a longer text comes alone."""
    start, size = 0, 0
    for at, n in enumerate(batch["n_bytes"].to_pylist()):
        if at > start and size + n > CHUNK_CHARS:
            yield batch.slice(start, at - start)
            start, size = at, 0
        size += n
    if batch.num_rows:
        yield batch.slice(start)


def tokens_of(prefix_tokens: Column, characters: Column | None = None) -> Column:
    """Tokens of a text's first ``characters``, or of the whole text."""
    end = F.size(prefix_tokens) if characters is None else F.least(characters, F.size(prefix_tokens))
    return F.when(end > 0, F.element_at(prefix_tokens, end.cast("int"))).otherwise(0)


def fitting_characters(prefix_tokens: Column, budget: Column) -> Column:
    """Length in characters of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
