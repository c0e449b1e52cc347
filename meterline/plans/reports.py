"""Batch report jobs over typed trips.

Each job reads ``yellow_trips`` (or trip CSV lines) from a folder of tables, computes one report,
and, where the report is meant to be stored, writes it as a single CSV file and returns the stored
rows read back. Reading back the small stored file means the aggregate runs exactly once, and the
caller sees precisely what was written.

``output_dir`` names the report folder; an existing one is replaced only with ``replace=True``. By
default each run writes a new folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import operators as ops
from meterline.operators import demand, figures, sharing
from meterline.operators.history import add_to_history, typed_raw_trips
from meterline.plans.trips import RAW_TRIPS, load_raw_trips
from meterline.schemas import (
    DESTINATION_INCOME_SCHEMA,
    HOURLY_PICKUPS_SCHEMA,
    ROUTE_REPORT_SCHEMA,
    TIP_DISTRIBUTION_SCHEMA,
    TRIP_SCHEMA,
    WEEKDAY_INCOME_SCHEMA,
)
from meterline.session import new_work_path, use_utc
from meterline.sources import (
    preview,
    raw_trips_from_lines,
    read_report,
    read_table,
    trips_from_lines,
    write_report,
)

TRIPS = "yellow_trips"
CSV_LINES = "trip_csv_lines"


def load_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with the fixed 19-column schema."""
    use_utc(spark)
    return read_table(spark, tables_dir, TRIPS, schema=TRIP_SCHEMA)


def load_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.enrich_trips(load_trips(spark, tables_dir))


def store(spark: SparkSession, report: DataFrame, schema, name: str, output_dir: str | None = None,
          replace: bool = False) -> DataFrame:
    """Write a report as one CSV file and return it read back with its schema, in stored order."""
    path = output_dir or new_work_path(spark, name)
    write_report(report, path, replace=replace or output_dir is None)
    return read_report(spark, path, schema)


def route_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 replace: bool = False) -> DataFrame:
    """Trips per pickup-to-drop-off quadrant route, busiest first, stored as one CSV."""
    report = ops.route_counts(ops.with_quadrants(load_trips(spark, tables_dir)))
    return store(spark, report, ROUTE_REPORT_SCHEMA, "route_report", output_dir, replace)


def weekday_income_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          replace: bool = False) -> DataFrame:
    """Trip count, mean income and income quartiles per weekday, Monday first, stored.

    The quartiles must be observed values within n/10000 ranks of the exact ones; the distributed
    exact computation meets that with no error and scales better than per-task sketches.
    """
    report = ops.weekday_income(ops.with_weekday_name(load_trips(spark, tables_dir)))
    return store(spark, report, WEEKDAY_INCOME_SCHEMA, "weekday_income_report", output_dir, replace)


def destination_income_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              replace: bool = False) -> DataFrame:
    """Total income per drop-off quadrant, largest first, stored."""
    report = ops.destination_income(ops.with_quadrants(load_trips(spark, tables_dir)))
    return store(spark, report, DESTINATION_INCOME_SCHEMA, "destination_income_report", output_dir, replace)


def hourly_pickups_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          replace: bool = False) -> DataFrame:
    """Known-vendor pickups, distance p90 and price deviation per hour, busiest first, stored."""
    report = ops.hourly_pickups(load_trips(spark, tables_dir))
    return store(spark, report, HOURLY_PICKUPS_SCHEMA, "hourly_pickups_report", output_dir, replace)


def tip_distribution_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            replace: bool = False) -> DataFrame:
    """Tip statistics per drop-off quadrant, highest mean tip first, stored."""
    report = ops.tip_distribution(ops.with_quadrants(load_trips(spark, tables_dir)))
    return store(spark, report, TIP_DISTRIBUTION_SCHEMA, "tip_distribution_report", output_dir, replace)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest routes with their position, as the route report displays them."""
    return ops.top_routes(ops.with_quadrants(load_trips(spark, tables_dir)), k=10)


def route_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route counts as an origin-by-destination matrix with zeros for absent pairs."""
    return ops.route_matrix(ops.with_quadrants(load_trips(spark, tables_dir)))


def hourly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly pickup report in clock order."""
    return ops.hourly_timeline(ops.hourly_pickups(load_trips(spark, tables_dir)))


def report_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the route report in a new folder and load it back (one CSV file, or an error)."""
    report = ops.route_counts(ops.with_quadrants(load_trips(spark, tables_dir)))
    path = write_report(report, new_work_path(spark, "route_report"))
    return read_report(spark, path, ROUTE_REPORT_SCHEMA)


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with both quadrants and the pickup weekday name; no row removed."""
    return load_enriched(spark, tables_dir)


def trip_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few loaded trips to check a load by eye."""
    return preview(load_trips(spark, tables_dir), n)


def weekday_income_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday income report with exact quartiles."""
    return ops.weekday_income(ops.with_weekday_name(load_trips(spark, tables_dir)), method="distributed")


def hourly_pickups_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly pickup report with an exact 90th percentile of distance."""
    return ops.hourly_pickups(load_trips(spark, tables_dir), method="distributed")


def cleaned_tip_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tip report over plausible trips only (duration from the typed meter times)."""
    plausible = ops.prepare_trips(load_trips(spark, tables_dir), typed=True)
    return ops.tip_distribution(ops.with_quadrants(plausible))


def load_csv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return trips_from_lines(read_table(spark, tables_dir, CSV_LINES))


def trip_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips parsed by position from trip CSV lines, header lines skipped."""
    return load_csv_trips(spark, tables_dir)


def raw_trip_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips (meter times as written) parsed by position from trip CSV lines."""
    use_utc(spark)
    return raw_trips_from_lines(read_table(spark, tables_dir, CSV_LINES))


def csv_route_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     replace: bool = False) -> DataFrame:
    """The route report end to end from trip CSV lines, stored as one CSV."""
    report = ops.route_counts(ops.with_quadrants(load_csv_trips(spark, tables_dir)))
    return store(spark, report, ROUTE_REPORT_SCHEMA, "csv_route_report", output_dir, replace)


def trip_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips hit by each data-quality rule (NULLs, zero coordinates, impossible times and
    amounts), to judge how much of the uncleaned reports rests on dirty records."""
    return ops.trip_quality_audit(load_trips(spark, tables_dir))


def route_income_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per pickup-to-drop-off quadrant pair as an origin-by-destination matrix."""
    return ops.route_income_matrix(ops.with_quadrants(load_trips(spark, tables_dir)))


def weekday_hour_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, known-vendor pickups and mean income per (weekday, hour): the data of a demand heatmap."""
    return ops.weekday_hour_pickups(ops.with_weekday_name(load_trips(spark, tables_dir)))


def trip_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three forms in which months of trips arrive, typed alike."""
    return {
        TRIPS: load_trips(spark, tables_dir),
        CSV_LINES: load_csv_trips(spark, tables_dir),
        RAW_TRIPS: typed_raw_trips(load_raw_trips(spark, tables_dir)),
    }


def trip_history(spark: SparkSession, tables_dir: str, history: str | None = None, undated: str | None = None) -> DataFrame:
    """Typed, CSV and raw trips merged into one stored history by pickup date, every record once."""
    history = history or new_work_path(spark, "trip_history")
    return add_to_history(trip_sources(spark, tables_dir), history, undated or f"{history}-undated")


def take_in_trips(sources: dict[str, DataFrame], store: str) -> DataFrame:
    """Add arriving trips to the history in the folder ``store`` and bring its daily figures up to date.

    Returns the stored figures. Only the pickup dates that occur in ``sources`` are read again.
    """
    history = add_to_history(sources, f"{store}/history", f"{store}/undated")
    dates = set()
    for trips in sources.values():
        days = trips.select(F.to_date("tpep_pickup_datetime").alias("day")).distinct().where("day is not null")
        dates.update(row["day"] for row in days.collect())
    figures.update_figures(history, sorted(dates), f"{store}/figures")
    return history.sparkSession.read.parquet(f"{store}/figures")


def running_trip_report(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Trips, income and tips per month and drop-off quadrant, merged from daily figures kept up to date as trips arrive."""
    store = store or new_work_path(spark, "running_trip_report")
    for name, trips in trip_sources(spark, tables_dir).items():
        daily = take_in_trips({name: trips}, store)
    return figures.merge_figures(daily, F.trunc("pickup_date", "month").alias("pickup_month"))


def pickup_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per quadrant and hour of the last week of January 2015, forecast from the weeks before."""
    return demand.pickup_demand_forecast(load_trips(spark, tables_dir))


def pickup_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 spots around which pickups gather, to place stands and waiting drivers."""
    return demand.pickup_hotspots(load_trips(spark, tables_dir))


def shared_ride_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible trips that could have shared one cab, each with its best partner."""
    trips = ops.prepare_trips(load_trips(spark, tables_dir), typed=True)
    return sharing.best_partners(sharing.fitting_trips(trips))
