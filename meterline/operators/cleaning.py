"""Trip preparation for profiling and modelling: parse, derive, filter, classify.

All derived columns are native expressions added in one projection and fused into one
code-generated stage. Bounds on recorded columns are pushed into the scan; parsed times are
computed once per row behind a fence, so the duration bounds do not re-parse them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import (
    TRIP_TIME_PATTERN,
    hour_category,
    parse_trip_time,
    weekend_flag,
    whole_minutes_between,
)
from meterline.functions.geo import EARTH_RADIUS_MILES, haversine_miles


@dataclass(frozen=True)
class TripBounds:
    """Plausibility bounds of a trip: open intervals for duration, passengers (upper bound
    inclusive) and distance; closed boxes for both ends' coordinates."""

    max_minutes: float = 180.0
    max_passengers: int = 6
    max_distance: float = 50.0
    min_latitude: float = 40.4
    max_latitude: float = 41.0
    min_longitude: float = -74.3
    max_longitude: float = -73.7


DEFAULT_BOUNDS = TripBounds()

# Duration classes in minutes (upper bounds inclusive) and the long-trip label threshold.
SHORT_MINUTES = 10.0
MEDIUM_MINUTES = 30.0
LONG_TRIP_MINUTES = 20.0


def parse_trip_times(raw: DataFrame, pattern: str = TRIP_TIME_PATTERN) -> DataFrame:
    """Add ``pickup_datetime`` and ``dropoff_datetime`` parsed from the raw text with an exact pattern.

    The two parsed times come out of a one-element ``inline``. Catalyst pushes a filter through a
    plain projection by copying the projected expressions into the predicate, which would parse the
    text again for every conjunct on the times; a filter cannot move below the generator, so the
    parse runs once per row. Filters on the other columns still reach the scan, and unused columns
    are still pruned from it.
    """
    times = F.struct(
        parse_trip_time("tpep_pickup_datetime", pattern).alias("pickup_datetime"),
        parse_trip_time("tpep_dropoff_datetime", pattern).alias("dropoff_datetime"),
    )
    return raw.select("*", F.inline(F.array(times)))


def typed_trip_times(trips: DataFrame) -> DataFrame:
    """Add ``pickup_datetime`` and ``dropoff_datetime`` from already typed meter times."""
    return trips.withColumns(
        {"pickup_datetime": F.col("tpep_pickup_datetime"), "dropoff_datetime": F.col("tpep_dropoff_datetime")}
    )


def derived_trip_columns(radius: float = EARTH_RADIUS_MILES) -> dict[str, Column]:
    """Duration, calendar parts, day part, weekend flag and haversine distance, from
    ``pickup_datetime`` / ``dropoff_datetime`` and the coordinates."""
    pickup = F.col("pickup_datetime")
    hour = F.hour(pickup)
    dow = F.dayofweek(pickup)
    return {
        "trip_duration_minutes": whole_minutes_between("pickup_datetime", "dropoff_datetime"),
        "pickup_hour": hour,
        "pickup_day_of_week": dow,
        "pickup_month": F.month(pickup),
        "pickup_day_of_year": F.dayofyear(pickup),
        "hour_category": hour_category(hour),
        "is_weekend": weekend_flag(dow),
        "calculated_distance": haversine_miles(
            "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", radius
        ),
    }


def with_trip_features(df: DataFrame, radius: float = EARTH_RADIUS_MILES) -> DataFrame:
    """Add every derived column of :func:`derived_trip_columns` in one projection."""
    return df.withColumns(derived_trip_columns(radius))


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes``: whole-second difference of the parsed times over 60."""
    return df.withColumn("trip_duration_minutes", whole_minutes_between("pickup_datetime", "dropoff_datetime"))


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add ``pickup_hour``, ``pickup_day_of_week`` (1 Sunday), ``pickup_month`` and ``pickup_day_of_year``."""
    parts = derived_trip_columns()
    return df.withColumns({k: parts[k] for k in ("pickup_hour", "pickup_day_of_week", "pickup_month",
                                                 "pickup_day_of_year")})


def with_hour_category(df: DataFrame, hour: str = "pickup_hour") -> DataFrame:
    """Add ``hour_category`` (Morning 6-12, Afternoon 13-18, Evening 19-22, otherwise Night)."""
    return df.withColumn("hour_category", hour_category(hour))


def with_weekend_flag(df: DataFrame, day: str = "pickup_day_of_week") -> DataFrame:
    """Add int ``is_weekend``: 1 for day 1 (Sunday) or 7 (Saturday), else 0."""
    return df.withColumn("is_weekend", weekend_flag(day))


def with_haversine(df: DataFrame, radius: float = EARTH_RADIUS_MILES) -> DataFrame:
    """Add ``calculated_distance``, great-circle miles between pickup and drop-off."""
    return df.withColumn("calculated_distance", haversine_miles("pickup_latitude", "pickup_longitude",
                                                                "dropoff_latitude", "dropoff_longitude", radius))


def is_plausible_duration(bounds: TripBounds = DEFAULT_BOUNDS, duration: str = "trip_duration_minutes") -> Column:
    """0 < duration < max_minutes; NULL fails."""
    d = F.col(duration)
    return (d > 0) & (d < bounds.max_minutes)


def is_plausible_trip_record(bounds: TripBounds = DEFAULT_BOUNDS) -> Column:
    """The bounds on recorded columns (passengers, distance, both ends' coordinates).

    They read stored columns only, so a filter on them is pushed into the scan.
    """
    pc = F.col("passenger_count")
    dist = F.col("trip_distance")
    return (
        (pc > 0)
        & (pc <= bounds.max_passengers)
        & (dist > 0)
        & (dist < bounds.max_distance)
        & F.col("pickup_latitude").between(bounds.min_latitude, bounds.max_latitude)
        & F.col("pickup_longitude").between(bounds.min_longitude, bounds.max_longitude)
        & F.col("dropoff_latitude").between(bounds.min_latitude, bounds.max_latitude)
        & F.col("dropoff_longitude").between(bounds.min_longitude, bounds.max_longitude)
    )


def is_plausible(bounds: TripBounds = DEFAULT_BOUNDS, duration: str = "trip_duration_minutes") -> Column:
    """True when every bound holds; a NULL or NaN in any tested column makes it false or NULL."""
    return is_plausible_duration(bounds, duration) & is_plausible_trip_record(bounds)


def filter_valid_trips(df: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep trips passing every plausibility bound (a NULL fails)."""
    return df.where(is_plausible(bounds))


def with_duration_classes(df: DataFrame, short: float = SHORT_MINUTES, medium: float = MEDIUM_MINUTES,
                          long_minutes: float = LONG_TRIP_MINUTES) -> DataFrame:
    """Add ``trip_category`` (Short / Medium / Long) and the double label ``is_long_trip``.

    The two disagree on purpose: a 25-minute trip is 'Medium' and also a long trip (1.0).
    """
    d = F.col("trip_duration_minutes")
    return df.withColumns(
        {
            "trip_category": F.when(d <= short, F.lit("Short")).when(d <= medium, F.lit("Medium")).otherwise(F.lit("Long")),
            "is_long_trip": F.when(d > long_minutes, F.lit(1.0)).otherwise(F.lit(0.0)),
        }
    )


def prepare_trips(raw: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS, typed: bool = False) -> DataFrame:
    """Parse (or take typed) times, derive features, drop implausible trips, add duration classes.

    The 19 input columns stay; repeated rows stay repeated. Bounds on recorded columns are applied
    before the times are parsed (and reach the scan); the duration bounds after.
    """
    recorded = raw.where(is_plausible_trip_record(bounds))
    timed = typed_trip_times(recorded) if typed else parse_trip_times(recorded)
    derived = with_trip_features(timed)
    return with_duration_classes(derived.where(is_plausible_duration(bounds)))


def cleaning_audit(raw: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS, typed: bool = False) -> DataFrame:
    """One row: rows_loaded, rows_kept and rows_removed by the plausibility filter, in one pass."""
    timed = typed_trip_times(raw) if typed else parse_trip_times(raw)
    derived = timed.withColumn(
        "trip_duration_minutes", whole_minutes_between("pickup_datetime", "dropoff_datetime")
    )
    counts = derived.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.coalesce(is_plausible(bounds), F.lit(False))).alias("rows_kept"),
    )
    return counts.select("rows_loaded", "rows_kept", (F.col("rows_loaded") - F.col("rows_kept")).alias("rows_removed"))
