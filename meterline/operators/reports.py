"""The batch trip reports.

Every report is one grouped aggregate over enriched trips. Spark runs each as a partial
(map-side) aggregate, a shuffle of one small buffer per group and task, and a final merge, so a
group holding a large share of the trips (the airport quadrant) costs no more than any other.
Quantiles are computed exactly from per-value counts that are range-partitioned, so no group is
ever gathered in one task; a percentile_approx sketch is available for small inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import weekday_position
from meterline.functions.geo import QUADRANT_LABELS
from meterline.operators.quantiles import (
    COUNT_COL,
    attach_quantiles,
    quantiles_from_counts,
    value_counts,
)

# Relative rank error of the sketch quantiles is 1 / accuracy.
DEFAULT_ACCURACY = 10000

# Quantile methods: "distributed" is exact and never gathers a group in one task; "sketch" is
# percentile_approx, one mergeable sketch per map task and group, all merged in one reducer per
# group, which suits small inputs only.
QUANTILE_METHODS = ("distributed", "sketch")


def _check_method(method: str) -> None:
    if method not in QUANTILE_METHODS:
        raise ValueError(f"unknown quantile method {method!r}; use one of {QUANTILE_METHODS}")


def top_by(report: DataFrame, measure: str, keys: list[str] | tuple[str, ...], k: int | None = None,
           nulls_last: bool = True) -> DataFrame:
    """Sort by a measure, largest first, ties broken by the group keys; optionally keep the top k."""
    m = F.col(measure).desc_nulls_last() if nulls_last else F.col(measure).desc_nulls_first()
    ordered = report.orderBy(m, *[F.col(c).asc_nulls_first() for c in keys])
    return ordered.limit(k) if k is not None else ordered


def order_by_weekday(report: DataFrame, day: str = "day_of_week") -> DataFrame:
    """Monday first to Sunday last, with the NULL day first."""
    return report.orderBy(weekday_position(day).asc_nulls_first(), F.col(day).asc_nulls_first())


def route_counts(enriched: DataFrame) -> DataFrame:
    """Trips per (pickup_quadrant, dropoff_quadrant), busiest first, ties by the quadrants."""
    counts = enriched.groupBy("pickup_quadrant", "dropoff_quadrant").agg(F.count(F.lit(1)).alias("count"))
    return top_by(counts, "count", ["pickup_quadrant", "dropoff_quadrant"])


def top_routes(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest routes with their 1-based position.

    The ranking window runs over the route groups (at most 36 rows), not over trips.
    """
    counts = enriched.groupBy("pickup_quadrant", "dropoff_quadrant").agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col("pickup_quadrant").asc(), F.col("dropoff_quadrant").asc())
    ranked = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("position", "pickup_quadrant", "dropoff_quadrant", "count").orderBy("position")


def route_matrix(enriched: DataFrame, labels: tuple[str, ...] = QUADRANT_LABELS) -> DataFrame:
    """Route counts as an origin-by-destination matrix.

    One row per label seen at either end (a destination-only label gets a row of zeros), one column
    per label, 0 for pairs that never occur, rows in label order. The pivot runs on the aggregated
    routes, so its input is at most len(labels)^2 rows.
    """
    counts = enriched.groupBy("pickup_quadrant", "dropoff_quadrant").agg(F.count(F.lit(1)).alias("count"))
    destination_rows = counts.select(
        F.col("dropoff_quadrant").alias("pickup_quadrant"),
        F.lit(None).cast("string").alias("dropoff_quadrant"),
        F.lit(0).cast("long").alias("count"),
    )
    cells = counts.unionByName(destination_rows)
    matrix = cells.groupBy("pickup_quadrant").pivot("dropoff_quadrant", list(labels)).agg(F.sum("count"))
    filled = matrix.select(
        "pickup_quadrant", *[F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("long").alias(lab) for lab in labels]
    )
    return filled.orderBy("pickup_quadrant")


def route_income_matrix(enriched: DataFrame, labels: tuple[str, ...] = QUADRANT_LABELS) -> DataFrame:
    """Income (sum of total_amount) per origin-by-destination quadrant pair, as a matrix.

    Same rows and columns as :func:`route_matrix`; a pair without trips or without known totals
    holds 0.0. The pivot runs on the aggregated pairs.
    """
    income = enriched.groupBy("pickup_quadrant", "dropoff_quadrant").agg(F.sum("total_amount").alias("income"))
    destination_rows = income.select(
        F.col("dropoff_quadrant").alias("pickup_quadrant"),
        F.lit(None).cast("string").alias("dropoff_quadrant"),
        F.lit(None).cast("double").alias("income"),
    )
    cells = income.unionByName(destination_rows)
    matrix = cells.groupBy("pickup_quadrant").pivot("dropoff_quadrant", list(labels)).agg(F.sum("income"))
    filled = matrix.select(
        "pickup_quadrant", *[F.coalesce(F.col(f"`{lab}`"), F.lit(0.0)).cast("double").alias(lab) for lab in labels]
    )
    return filled.orderBy("pickup_quadrant")


def weekday_hour_pickups(enriched: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Per (pickup weekday, pickup hour): trips, pickups with a known vendor and mean income.

    One grouped aggregate over at most 7 x 24 (+ NULL) groups, Monday first, then clock order.
    """
    agg = enriched.groupBy("day_of_week", F.hour(ts).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("VendorID").alias("pickup_count"),
        F.avg("total_amount").alias("avg_income"),
    )
    return agg.orderBy(weekday_position("day_of_week").asc_nulls_first(), F.col("day_of_week").asc_nulls_first(),
                       F.col("pickup_hour").asc_nulls_first())


def _approx_quartiles(value: str, accuracy: int) -> Column:
    return F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)


def weekday_income(enriched: DataFrame, method: str = "distributed", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per pickup weekday: trip_count, avg_income and quartiles of total_amount, Monday first.

    The quartiles are observed values. ``method="distributed"`` returns the exact ones (rank
    ceil(p*n)), which also meets any approximation bound, computed without gathering a weekday in
    one task (:mod:`meterline.operators.quantiles`); ``method="sketch"`` uses one
    ``percentile_approx`` sketch for all three (rank error at most n / accuracy).
    """
    _check_method(method)
    if method == "distributed":
        # One scan: the count, mean and quartiles all come from rows per (weekday, amount).
        counts = value_counts(enriched, ["day_of_week"], "total_amount")
        amount, n = F.col("total_amount"), F.col(COUNT_COL)
        base = counts.groupBy("day_of_week").agg(
            F.sum(n).alias("trip_count"),
            (F.sum(amount * n) / F.sum(F.when(amount.isNotNull(), n))).alias("avg_income"),
        )
        agg = attach_quantiles(base, quantiles_from_counts(counts, ["day_of_week"], "total_amount",
                                                           [0.25, 0.5, 0.75]), ["day_of_week"])
    else:
        agg = enriched.groupBy("day_of_week").agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("total_amount").alias("avg_income"),
            _approx_quartiles("total_amount", accuracy).alias("_q"),
        )
    out = agg.select(
        "day_of_week",
        "trip_count",
        "avg_income",
        F.col("_q")[0].alias("income_q1"),
        F.col("_q")[1].alias("income_median"),
        F.col("_q")[2].alias("income_q3"),
    )
    return order_by_weekday(out)


def destination_income(enriched: DataFrame) -> DataFrame:
    """Sum of total_amount per drop-off quadrant, largest first (NULL last), ties by quadrant."""
    agg = enriched.groupBy("dropoff_quadrant").agg(F.sum("total_amount").alias("total_income"))
    return top_by(agg, "total_income", ["dropoff_quadrant"])


def hourly_pickups(trips: DataFrame, method: str = "distributed", accuracy: int = DEFAULT_ACCURACY,
                   ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Per pickup hour: pickups with a known vendor, 90th percentile of distance, price deviation.

    ``pickup_count`` counts rows with a non-NULL VendorID; the other two measures use every row of
    the hour. Busiest hour first, ties by hour. ``method`` chooses the percentile computation as in
    :func:`weekday_income`.
    """
    _check_method(method)
    hourly = trips.withColumn("pickup_hour", F.hour(ts))
    if method == "distributed":
        # One scan: the count and the deviation come from partial figures per (hour, distance).
        n = F.count("total_amount")
        counts = value_counts(hourly, ["pickup_hour"], "trip_distance", F.count("VendorID").alias("_vendors"), n.alias("_n"),
                              F.avg("total_amount").alias("_mean"), (F.var_pop("total_amount") * n).alias("_squares"),
                              F.min("total_amount").alias("_low"), F.max("total_amount").alias("_high"))
        hours = counts.groupBy(F.col("pickup_hour").alias("_hour")).agg(
            F.sum("_vendors").alias("pickup_count"), F.sum("_n").alias("_total"),
            F.try_divide(F.sum(F.col("_n") * F.col("_mean")), F.sum("_n")).alias("_centre"))
        # Squares around the mean of the hour: sums of raw squares would lose the digits that matter.
        around = F.sum(F.col("_squares") + F.col("_n") * F.pow(F.col("_mean") - F.col("_centre"), 2))
        deviation = F.when(F.min("_low") == F.max("_high"), 0.0).otherwise(F.sqrt(around / (F.col("_total") - 1)))
        base = counts.join(hours, F.col("pickup_hour").eqNullSafe(F.col("_hour"))).groupBy(
            "pickup_hour", "pickup_count", "_total").agg(F.when(F.col("_total") > 1, deviation).alias("price_stddev")).drop("_total")
        agg = attach_quantiles(base, quantiles_from_counts(counts, ["pickup_hour"], "trip_distance", [0.9]), ["pickup_hour"])
    else:
        agg = hourly.groupBy("pickup_hour").agg(
            F.count("VendorID").alias("pickup_count"), F.stddev_samp("total_amount").alias("price_stddev"),
            F.array(F.percentile_approx("trip_distance", 0.9, accuracy)).alias("_q"),
        )
    out = agg.select("pickup_hour", "pickup_count", F.col("_q")[0].alias("distance_p90"), "price_stddev")
    return top_by(out, "pickup_count", ["pickup_hour"])


def hourly_timeline(hourly: DataFrame) -> DataFrame:
    """The hourly report in clock order, the NULL hour first."""
    return hourly.orderBy(F.col("pickup_hour").asc_nulls_first())


def tip_distribution(enriched: DataFrame) -> DataFrame:
    """Tip statistics per drop-off quadrant, highest mean tip first, ties by quadrant.

    ``tip_percentage`` is the mean per-trip tip / fare as a fraction; a zero or NULL fare gives no
    ratio (the trip still counts in ``trip_count``). Variance is the sample form; skewness is the
    population form m3 / m2^1.5.
    """
    agg = enriched.groupBy("dropoff_quadrant").agg(
        F.avg("tip_amount").alias("avg_tip"),
        F.avg(F.try_divide(F.col("tip_amount"), F.col("fare_amount"))).alias("tip_percentage"),
        F.sum("tip_amount").alias("total_tips"),
        F.count(F.lit(1)).alias("trip_count"),
        F.skewness("tip_amount").alias("tip_skewness"),
        F.var_samp("tip_amount").alias("tip_variance"),
    )
    return top_by(agg, "avg_tip", ["dropoff_quadrant"])
