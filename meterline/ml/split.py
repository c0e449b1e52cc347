"""Reproducible train/test split.

``randomSplit`` depends on how rows are partitioned, so the same data read with a different file
layout or executor count gives a different split. Here each row's side is decided by a 64-bit hash
of its own values, its number among equal rows and the seed: identical on any cluster.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import announce

log = logging.getLogger("meterline")

SPLIT_COL = "split"
COPY_COL = "copy"
_BUCKETS = 1 << 30


def hash_fraction(cols: list[str], seed: int) -> Column:
    """A uniform value in [0, 1) computed from the row's columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / F.lit(float(_BUCKETS))


def number_copies(df: DataFrame, spread: int = 16) -> DataFrame:
    """``df`` with ``copy``: 0, 1, 2 … for the rows that are equal in every column.

    Equal rows are counted, in ``spread`` parts each, and written out again from the counts, so the copies
    of one record neither travel nor end in one task.
    """
    columns = df.columns
    parts = df.withColumn("_part", F.spark_partition_id() % spread).groupBy(*columns, "_part").agg(
        F.count(F.lit(1)).alias("_times"))
    earlier = Window.partitionBy(*columns).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_times").over(earlier), F.lit(0))
    numbered = parts.withColumn("_first", first)
    return numbered.select(*columns, F.explode(F.sequence("_first", F.col("_first") + F.col("_times") - 1)).alias(COPY_COL))


def assign_split(df: DataFrame, train: float = 0.7, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Add ``split`` = 'train' or 'test'. ``key`` defaults to every column of the row.

    Each copy of a repeated row has its own hash, so a record that makes up much of the table does not
    move the training share.
    """
    cols = [*(key or df.columns), COPY_COL]
    side = F.when(hash_fraction(cols, seed) < F.lit(train), F.lit("train")).otherwise(F.lit("test"))
    return number_copies(df).withColumn(SPLIT_COL, side).drop(COPY_COL)


def split_sizes(split: DataFrame) -> dict[str, int]:
    """Count the rows on each side (one aggregate pass) and log them."""
    row = split.agg(
        F.count_if(F.col(SPLIT_COL) == "train").alias("train"),
        F.count_if(F.col(SPLIT_COL) == "test").alias("test"),
    ).first()
    sizes = {"train": row["train"], "test": row["test"]}
    announce(log, "split: %(train)d training rows, %(test)d test rows", sizes)
    return sizes


def train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of an assigned split."""
    return split.where(F.col(SPLIT_COL) == "train"), split.where(F.col(SPLIT_COL) == "test")
