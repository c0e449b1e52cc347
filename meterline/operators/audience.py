"""Readers shared between news categories, from one small mergeable sketch per day and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the entries of a sketch: at most 128 KB each and a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_audiences(views: DataFrame) -> DataFrame:
    """A theta sketch of the readers of every ``event_date`` and ``category``, as ``readers``.

    Views without a user or category are ignored. Sketches are built before the shuffle, so a category that holds
    most views costs each task one sketch.
    """
    known = views.where("user_id is not null and category is not null")
    return known.groupBy("event_date", "category").agg(
        F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE).alias("readers"))


def audience_overlap(audiences: DataFrame, days: int = 7) -> DataFrame:
    """Readers of each two categories, and of both, in the ``days`` days up to every date of ``audiences``.

    ``audiences`` is a stored table of :func:`daily_audiences`; no view is read again, whatever the span. Both
    categories of a row have views in the span; ``category_a`` comes first in byte order.
    """
    dates = audiences.select(F.col("event_date").alias("last_date")).distinct()
    reached = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = audiences.withColumn("later", reached).withColumn("last_date", F.date_add("event_date", F.col("later")))
    spans = spread.join(dates, "last_date").groupBy("last_date", "category").agg(
        F.theta_union_agg("readers", SKETCH_SIZE).alias("readers"))
    a, b = (spans.select("last_date", F.col("category").alias(f"category_{x}"), F.col("readers").alias(f"sketch_{x}")) for x in "ab")
    pairs = a.join(b, "last_date").where("category_a < category_b")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return pairs.select("last_date", "category_a", "category_b", size("sketch_a").alias("readers_a"),
                        size("sketch_b").alias("readers_b"), size(F.theta_intersection("sketch_a", "sketch_b")).alias("shared_readers"))
