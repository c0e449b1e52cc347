"""Trip preparation and profiling jobs over raw trip records (meter times as text)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterline import operators as ops
from meterline.ml.features import DURATION_LABEL, NUMERIC_FEATURES
from meterline.operators.demand import correlations
from meterline.schemas import RAW_TRIP_SCHEMA
from meterline.session import announce, use_utc
from meterline.sources import read_table

log = logging.getLogger("meterline")

RAW_TRIPS = "trip_records_raw"

# Columns whose correlations are reported: every numeric model feature, then the label.
CORRELATED = (*NUMERIC_FEATURES, DURATION_LABEL)


def load_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip records; an unreadable path raises instead of yielding invented rows."""
    use_utc(spark)
    return read_table(spark, tables_dir, RAW_TRIPS, schema=RAW_TRIP_SCHEMA)


def prepared_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared trips without side effects (no counting pass)."""
    return ops.prepare_trips(load_raw_trips(spark, tables_dir))


def report_cleaning(audit: DataFrame) -> dict[str, int]:
    """Log and return the loaded / kept / removed counts of a one-row audit."""
    row = audit.first()
    counts = {"rows_loaded": row["rows_loaded"], "rows_kept": row["rows_kept"], "rows_removed": row["rows_removed"]}
    announce(log, "trip cleaning: %(rows_loaded)d loaded, %(rows_kept)d kept, %(rows_removed)d removed", counts)
    return counts


def trip_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, derive, filter and classify raw trips; logs the loaded / kept / removed counts.

    The counts come from one aggregate pass over the few columns the filter reads.
    """
    raw = load_raw_trips(spark, tables_dir)
    report_cleaning(ops.cleaning_audit(raw))
    return ops.prepare_trips(raw)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: raw trips loaded, kept and removed by the plausibility filter."""
    return ops.cleaning_audit(load_raw_trips(spark, tables_dir))


def duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the cleaned trip duration."""
    return ops.duration_summary(prepared_trips(spark, tables_dir))


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips per duration class, largest first."""
    return ops.category_distribution(prepared_trips(spark, tables_dir))


def duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration and count of cleaned trips per pickup hour."""
    return ops.duration_by_hour(prepared_trips(spark, tables_dir))


def duration_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration and count of cleaned trips per pickup day number, Sunday first."""
    return ops.duration_by_weekday(prepared_trips(spark, tables_dir))


def duration_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration, mean meter distance and count of cleaned trips per passenger count."""
    return ops.duration_by_passengers(prepared_trips(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every pair of numeric trip features and trip minutes."""
    return correlations(prepared_trips(spark, tables_dir), CORRELATED)
