"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles. To find all pairs of
fingerprints within ``radius`` differing bits without comparing all of them, every fingerprint is
stored once per mask of a covering family: bit ``i`` gets a non-zero vector of ``radius + 1`` bits, and
the mask of vector ``v`` keeps the bits whose vector has an odd overlap with ``v``. At most ``radius``
differing bits put at most ``radius`` conditions on ``v``, so some mask drops all of them and the pair
meets in that mask's bucket. No pair within the radius can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.sources.tables import stored

BITS = 64
BUCKET = 1024


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text as an unsigned integer; a text without words gives 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total = len(words) - size + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8", total)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, total, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit value."""

    @F.pandas_udf("long")
    def votes(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, shingle) for x in texts], np.uint64).view(np.int64))

    return votes(text)


def covering_masks(kept: int, radius: int) -> list[int]:
    """Masks that extend ``kept`` by bits that it lacks: two values that agree on ``kept`` and differ in
    at most ``radius`` bits agree on one of them."""
    free = [i for i in range(BITS) if not kept >> i & 1]
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    return [
        kept | sum(1 << bit for i, bit in enumerate(free) if (vectors[i % len(vectors)] & v).bit_count() % 2)
        for v in vectors
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(values: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints ``value`` exactly as all pairs within
    ``radius`` bits would.

    A bucket gives a spanning forest of its pairs, not every pair. Buckets of more than ``bucket``
    fingerprints are split by covering masks over the bits still free, which keeps the guarantee; with
    few free bits left a bucket cannot hold more than that many different fingerprints.
    """
    if bucket < 2 ** (radius + 1):
        raise ValueError(f"bucket must be at least {2 ** (radius + 1)} for a radius of {radius}")
    spark = values.sparkSession
    first = F.array(*(F.lit(_signed(mask)).cast("long") for mask in covering_masks(0, radius)))
    entries, links = values.select("value", F.explode(first).alias("mask")), []
    while True:
        entries = entries.withColumn("key", F.col("value").bitwiseAND(F.col("mask")))
        sizes = entries.groupBy("mask", "key").count().where("count > 1")
        sizes = stored(sizes, "bucket-sizes")
        small = entries.join(sizes.where(F.col("count") <= bucket), ["mask", "key"])
        groups = small.groupBy("mask", "key").agg(F.collect_list("value").alias("members"))
        links.append(groups.select("members").mapInPandas(partial(_forests, radius=radius), "a long, b long"))
        large = sizes.where(F.col("count") > bucket)
        masks = [row["mask"] for row in large.select("mask").distinct().collect()]
        if not masks:
            break
        finer = [(mask, [_signed(m) for m in covering_masks(mask % (1 << BITS), radius)]) for mask in masks]
        steps = spark.createDataFrame(finer, "mask long, finer array<long>")
        split = entries.join(large, ["mask", "key"]).join(steps, "mask")
        entries = split.select("value", F.explode("finer").alias("mask")).distinct()
    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    return every.distinct()


def _forests(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = [pair for members in batch["members"] for pair in _forest(np.asarray(members, np.int64), radius)]
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _forest(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            for other in rest[near]:
                yield int(at), int(other)
            reached.extend(rest[near])
            rest = rest[~near]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group. Texts that are null or have no word share fingerprint 0. Rows may repeat;
    a null ``doc_id`` keeps its row and never names a group unless all ids of the group are null.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("value")), "fingerprints")
    firsts = prints.groupBy("value").agg(F.min("doc_id").alias("first"))
    parts = connected_components(near_links(firsts.select("value"), radius)).withColumnRenamed("node", "value")
    groups = firsts.join(parts, "value", "left").withColumn("part", F.coalesce("component", "value"))
    ids = groups.groupBy("part").agg(F.min("first").alias("component_id"))
    named = groups.select("value", "part").join(ids, "part").select("value", "component_id")
    return prints.join(named, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
