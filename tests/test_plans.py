"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from meterline import operators as ops
from meterline.plans import monitors, reports, trips
from meterline.sources import read_table
from meterline.streaming import monitors as mon


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


BATCH_JOBS = [
    reports.top_routes,
    reports.route_matrix,
    reports.weekday_income_exact,
    reports.hourly_pickups_exact,
    reports.cleaned_tip_distribution,
    reports.enriched_trips,
    reports.trip_csv_load,
    reports.trip_quality_audit,
    trips.cleaning_audit,
    trips.duration_by_hour,
    monitors.event_decode,
    monitors.event_decode_audit,
    monitors.article_window_counts,
    monitors.sessions_per_window,
    monitors.event_lateness_profile,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_in_plans(spark, sf0001, capsys, job):
    plan = _plan(job(spark, sf0001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_route_counts_read_only_coordinates(spark, sf0001, capsys):
    trips_df = read_table(spark, sf0001, "yellow_trips")
    plan = _plan(ops.route_counts(ops.with_quadrants(trips_df)), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    )
    assert "partial_count" in plan


def test_record_bounds_reach_the_scan(spark, sf0001, capsys):
    plan = _plan(trips.prepared_trips(spark, sf0001), capsys)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "passenger_count" in pushed and "trip_distance" in pushed


def test_message_json_is_parsed_once_per_row(spark, sf0001, capsys):
    events = monitors.events_batch(spark, sf0001)
    for df in (mon.sessions_per_window(events), mon.article_spikes(events), monitors.event_decode_audit(spark, sf0001)):
        nodes = _plan(df, capsys).split("\n\n(")[1:]
        parsing = [n.split("\n")[0] for n in nodes if "from_json(" in n]
        assert len(parsing) == 1 and "Generate" in parsing[0]


def test_exact_quantiles_do_not_gather_groups(spark, sf0001, capsys):
    plan = _plan(reports.weekday_income_exact(spark, sf0001), capsys)
    assert "percentile" not in plan.lower()
    assert "SinglePartition" not in plan


def test_trip_times_are_parsed_once_and_unused_columns_pruned(spark, sf0001, capsys):
    plan = _plan(trips.duration_by_hour(spark, sf0001), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "VendorID" not in schema and "fare_amount" not in schema and "total_amount" not in schema
    nodes = plan.split("\n\n(")[1:]
    parsing = [n.split("\n")[0] for n in nodes if "gettimestamp(" in n or "to_timestamp(" in n]
    assert len(parsing) == 1 and "Generate" in parsing[0]


@pytest.mark.parametrize("report", [reports.weekday_income_exact, reports.hourly_pickups_exact], ids=lambda r: r.__name__)
def test_quantile_reports_scan_the_trips_once(spark, sf0001, capsys, monkeypatch, report):
    from meterline.operators import quantiles

    scans = []
    stored = quantiles.stored
    monkeypatch.setattr(quantiles, "stored", lambda df, purpose: scans.append(_plan(df, capsys)) or stored(df, purpose))
    later = _plan(report(spark, sf0001), capsys)
    assert len(scans) == 1 and scans[0].count("Scan parquet") == 2 * scans[0].count("\n(1) Scan parquet")
    assert "yellow_trips" not in later
