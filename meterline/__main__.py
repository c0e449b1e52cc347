"""Command line: run one job over a folder of tables.

    python -m meterline list
    python -m meterline run route_report /data/tables --show 20
    python -m meterline run sessions_per_window /data/tables --output /shared/out/sessions --format parquet

Without ``--master`` the session comes from the environment (``spark-submit`` settings); the shared
work folder is the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from meterline.plans import models, monitors, reports, trips

# The jobs, by module; each is job(spark, tables_dir) -> DataFrame.
JOBS = {
    reports: (
        "route_report", "weekday_income_report", "destination_income_report", "hourly_pickups_report",
        "tip_distribution_report", "top_routes", "route_matrix", "hourly_timeline", "report_readback",
        "enriched_trips", "trip_preview", "weekday_income_exact", "hourly_pickups_exact",
        "cleaned_tip_distribution", "trip_csv_load", "raw_trip_csv_load", "csv_route_report",
        "trip_quality_audit", "route_income_matrix", "weekday_hour_pickups", "trip_history",
        "pickup_demand_forecast", "pickup_hotspots", "running_trip_report", "shared_ride_matches",
    ),
    trips: (
        "trip_preparation", "cleaning_audit", "duration_summary", "category_distribution", "duration_by_hour",
        "duration_by_weekday", "duration_by_passengers", "feature_correlations",
    ),
    monitors: (
        "event_decode", "event_decode_audit", "finance_location_monitor", "device_usage_monitor",
        "active_sessions_monitor", "article_spike_monitor", "bot_user_monitor", "article_window_counts",
        "sessions_per_window", "message_delivery_audit", "event_lateness_profile",
        "event_archive", "reader_visits", "daily_top_stories", "related_articles", "article_surge_monitor",
        "category_audience_overlap", "article_path_rank", "reader_retention", "reader_recommendations",
    ),
    models: (
        "feature_table", "train_test_split", "linear_duration", "forest_duration", "boosted_duration",
        "forest_importances", "logistic_long_trip", "forest_long_trip", "boosted_long_trip", "model_comparison",
        "scenario_predictions",
        "batch_duration_scoring", "duration_model_study", "duration_model_tuning",
        "duration_ranges", "model_confidence",
    ),
}


def jobs() -> dict:
    """Every job function by name."""
    return {name: getattr(module, name) for module, names in JOBS.items() for name in names}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from meterline.session import build_session

    spark = build_session(app_name=f"meterline-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
