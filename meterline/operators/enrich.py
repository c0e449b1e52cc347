"""Row-level enrichment of typed trips: quadrants and the pickup weekday. No row is removed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.functions.calendar import weekday_name
from meterline.functions.geo import CENTRE_LATITUDE, CENTRE_LONGITUDE, quadrant


def with_quadrants(trips: DataFrame, lon0: float = CENTRE_LONGITUDE, lat0: float = CENTRE_LATITUDE) -> DataFrame:
    """Add ``pickup_quadrant`` and ``dropoff_quadrant`` from each end's own coordinates."""
    return trips.withColumns(
        {
            "pickup_quadrant": quadrant("pickup_longitude", "pickup_latitude", lon0, lat0),
            "dropoff_quadrant": quadrant("dropoff_longitude", "dropoff_latitude", lon0, lat0),
        }
    )


def with_weekday_name(trips: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Add ``day_of_week``, the full English name of the pickup day (NULL for a NULL pickup)."""
    return trips.withColumn("day_of_week", weekday_name(ts))


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Quadrants then weekday name: the shared input of the batch reports."""
    return with_weekday_name(with_quadrants(trips))
