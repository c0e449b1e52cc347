"""Exact discrete quantiles per group, computed without gathering a group in one task.

The value at rank ceil(p * n) (rank 1 when p * n < 1) of each group's n non-NULL values:

1. count rows per (group, value) (:func:`value_counts`) – a hash aggregate with map-side combine,
   so repeated values collapse before the shuffle and a hot group spreads over every reducer by
   value; other per-group measures can be derived from the same counts, saving a second scan;
2. put the values into buckets of about equal size whose edges are constants
   (:mod:`meterline.operators.buckets`), and add up each group's counts per bucket;
3. find, from those totals, the buckets that hold a group's target ranks;
4. order only these buckets' values, with a running count, and keep the values at the targets.

No step holds more than one bucket's share of a group, whatever the skew or the number of map tasks,
and the result is exact. ``percentile_approx`` instead merges one sketch per map task and group in a
single reducer per group.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.buckets import BUCKET_COL, value_edges, with_bucket
from meterline.sources.tables import stored


def _null_safe(left_keys: list[str], right_keys: list[str]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left_keys, right_keys):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def _renamed(df: DataFrame, names: list[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """The same rows with ``names`` renamed, so a join with a relative of ``df`` is unambiguous."""
    new = [f"{prefix}{i}" for i in range(len(names))]
    return df.withColumnsRenamed(dict(zip(names, new))), new


COUNT_COL = "_c"


def value_counts(df: DataFrame, keys: list[str], value: str, *measures: Column) -> DataFrame:
    """Stored rows per (group, value), NULL values included: the reduced input of the exact quantiles.

    A hash aggregate with map-side combine, so repeated values collapse before the shuffle and a hot
    group is spread over the reducers by value. ``measures`` are further aggregates of the same rows,
    from which a report can derive its other columns without a second scan.
    """
    return stored(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(COUNT_COL), *measures), "value-counts")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, fractions: list[float],
                    partitions: int | None = None) -> DataFrame:
    """One row per group that has a non-NULL value: the group keys and ``_q``, the array of exact
    quantiles in the order of ``fractions``.

    ``partitions`` is the number of value buckets (default: the session's shuffle partitions).
    """
    return quantiles_from_counts(value_counts(df, keys, value), keys, value, fractions, partitions)


def quantiles_from_counts(counts: DataFrame, keys: list[str], value: str, fractions: list[float],
                          partitions: int | None = None) -> DataFrame:
    """:func:`exact_quantiles` from a table of :func:`value_counts`."""
    n_parts = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = counts.where(F.col(value).isNotNull()).select(*keys, value, COUNT_COL)
    known = with_bucket(known, value, value_edges(known, value, n_parts))

    totals = known.groupBy(*keys, BUCKET_COL).agg(F.sum(COUNT_COL).alias("_held"))
    by_group = Window.partitionBy(*keys)
    spans = totals.select(
        *keys, BUCKET_COL, "_held",
        (F.sum("_held").over(by_group.orderBy(BUCKET_COL)) - F.col("_held")).alias("_start"),
        F.sum("_held").over(by_group).alias("_n"),
    )
    targets = [F.greatest(F.lit(1), F.ceil(F.lit(float(p)) * F.col("_n"))) for p in fractions]

    def covered(first: Column, last: Column) -> list[Column]:
        return [(first <= target) & (target <= last) for target in targets]

    holding = spans.where(reduce(or_, covered(F.col("_start") + 1, F.col("_start") + F.col("_held")))).drop("_held")
    holding, holding_keys = _renamed(holding, [*keys, BUCKET_COL], "_o")
    # At most one bucket per group and fraction; adaptive execution picks the join by its measured size.
    near = known.join(holding, _null_safe([*keys, BUCKET_COL], holding_keys), "inner").drop(*holding_keys)

    running = Window.partitionBy(*keys, BUCKET_COL).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = near.withColumn("_last", F.col("_start") + F.sum(COUNT_COL).over(running))
    covers = covered(F.col("_last") - F.col(COUNT_COL) + 1, F.col("_last"))
    picks = [F.max(F.when(c, F.col(value))).alias(f"_q{i}") for i, c in enumerate(covers)]
    chosen = ranked.where(reduce(or_, covers)).groupBy(*keys).agg(*picks)
    return chosen.select(*keys, F.array(*[F.col(f"_q{i}") for i in range(len(fractions))]).alias("_q"))


def attach_quantiles(aggregated: DataFrame, quantiles: DataFrame, keys: list[str]) -> DataFrame:
    """``aggregated`` (one row per group) with the ``_q`` of ``quantiles``; a group without values
    gets NULL. Both sides hold one row per group, so the join is small."""
    quantiles, quantile_keys = _renamed(quantiles, keys, "_k")
    joined = aggregated.join(quantiles, _null_safe(keys, quantile_keys), "left")
    return joined.drop(*quantile_keys)


def with_exact_quantiles(aggregated: DataFrame, df: DataFrame, keys: list[str], value: str,
                         fractions: list[float]) -> DataFrame:
    """``aggregated`` (one row per group) with the exact quantiles of ``value`` in ``df`` attached."""
    return attach_quantiles(aggregated, exact_quantiles(df, keys, value, fractions), keys)
