"""Profiles of prepared trips: duration summary and per-group means.

Each is a grouped aggregate with map-side partial aggregation; the groups (hours, weekdays,
passenger counts, duration classes) are few, so results are tiny whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.reports import top_by


def duration_summary(prepared: DataFrame, column: str = "trip_duration_minutes") -> DataFrame:
    """One row of numbers: trip_count, mean, sample standard deviation, minimum and maximum."""
    d = F.col(column)
    return prepared.agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(d).alias("mean_minutes"),
        F.stddev_samp(d).alias("stddev_minutes"),
        F.min(d).cast("double").alias("min_minutes"),
        F.max(d).cast("double").alias("max_minutes"),
    )


def category_distribution(prepared: DataFrame) -> DataFrame:
    """Trips per duration class, largest first, ties by class name."""
    counts = prepared.groupBy("trip_category").agg(F.count(F.lit(1)).alias("count"))
    return top_by(counts, "count", ["trip_category"])


def _mean_duration_by(prepared: DataFrame, key: str, with_distance: bool = False) -> DataFrame:
    measures = [F.avg("trip_duration_minutes").alias("avg_duration")]
    if with_distance:
        measures.append(F.avg("trip_distance").alias("avg_distance"))
    measures.append(F.count(F.lit(1)).alias("trip_count"))
    return prepared.groupBy(key).agg(*measures).orderBy(F.col(key).asc_nulls_first())


def duration_by_hour(prepared: DataFrame) -> DataFrame:
    """Mean duration and trip count per pickup hour, in clock order."""
    return _mean_duration_by(prepared, "pickup_hour")


def duration_by_weekday(prepared: DataFrame) -> DataFrame:
    """Mean duration and trip count per pickup day number, Sunday (1) first."""
    return _mean_duration_by(prepared, "pickup_day_of_week")


def duration_by_passengers(prepared: DataFrame) -> DataFrame:
    """Mean duration, mean meter distance and trip count per passenger count."""
    return _mean_duration_by(prepared, "passenger_count", with_distance=True)


# Data-quality rules of typed trips: (rule name, condition on one row), in report order.
TRIP_QUALITY_RULES = (
    ("null_vendor", "VendorID IS NULL"),
    ("null_pickup_time", "tpep_pickup_datetime IS NULL"),
    ("null_dropoff_time", "tpep_dropoff_datetime IS NULL"),
    ("dropoff_not_after_pickup", "tpep_dropoff_datetime <= tpep_pickup_datetime"),
    ("longer_than_3_hours", "unix_timestamp(tpep_dropoff_datetime) - unix_timestamp(tpep_pickup_datetime) > 10800"),
    ("zero_pickup_coordinate", "pickup_longitude = 0 OR pickup_latitude = 0"),
    ("zero_dropoff_coordinate", "dropoff_longitude = 0 OR dropoff_latitude = 0"),
    ("null_pickup_coordinate", "pickup_longitude IS NULL OR pickup_latitude IS NULL"),
    ("null_dropoff_coordinate", "dropoff_longitude IS NULL OR dropoff_latitude IS NULL"),
    ("null_passengers", "passenger_count IS NULL"),
    ("passengers_out_of_range", "passenger_count < 1 OR passenger_count > 6"),
    ("distance_not_positive", "trip_distance <= 0"),
    ("distance_50_miles_or_more", "trip_distance >= 50"),
    ("zero_fare", "fare_amount = 0"),
    ("negative_total", "total_amount < 0"),
    ("total_differs_from_parts",
     "abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge)) > 0.005"),
    ("flag_not_y_or_n", "store_and_fwd_flag NOT IN ('Y', 'N')"),
)


def trip_quality_audit(trips: DataFrame) -> DataFrame:
    """Rows of typed trips hit by each data-quality rule, with the table's row count first.

    One global aggregate of conditional counts (a single pass, no shuffle of keys), stacked into
    one row per rule. A rule whose inputs are NULL does not count the row (NULL rules have their own).
    """
    counts = trips.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(name) for name, cond in TRIP_QUALITY_RULES],
    )
    names = ["rows", *[name for name, _ in TRIP_QUALITY_RULES]]
    stack = ", ".join(f"{i + 1}, '{n}', `{n}`" for i, n in enumerate(names))
    return counts.select(F.expr(f"stack({len(names)}, {stack}) AS (position, rule, trips)")).select(
        F.col("position").cast("int").alias("position"), "rule", "trips"
    )
