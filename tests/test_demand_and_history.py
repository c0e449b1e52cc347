"""Demand forecasts, hot spots, correlations, the trip history and the view archive."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import as_multiset, spark_rows
from meterline.operators import demand, history
from meterline.plans import monitors, reports, trips
from meterline.streaming.archive import archive_views
from meterline.streaming.runner import StreamRun


def _squared(rows, guess) -> float:
    return sum((r["actual"] - guess(r)) ** 2 for r in rows)


def test_forecast_beats_the_mean_and_ignores_the_coming_week(spark, data_root):
    recorded = reports.load_trips(spark, os.path.join(data_root, "sf0.1"))
    rows = demand.pickup_demand_forecast(recorded).collect()
    assert len(rows) == 672 == len({(r["pickup_quadrant"], r["hour_start"]) for r in rows})
    learnt = recorded.where("tpep_pickup_datetime < '2015-01-25'")
    blind = {(r["pickup_quadrant"], r["hour_start"]): r for r in demand.pickup_demand_forecast(learnt).collect()}
    assert all(blind[r["pickup_quadrant"], r["hour_start"]]["forecast"] == pytest.approx(r["forecast"]) for r in rows)
    assert all(r["actual"] == 0 for r in blind.values()) and sum(r["actual"] for r in rows) > 0
    usual = {}
    for r in reports.ops.with_quadrants(learnt).where("tpep_pickup_datetime >= '2015-01-01'").groupBy("pickup_quadrant").count().collect():
        usual[r["pickup_quadrant"]] = r["count"] / (24 * 24)
    assert _squared(rows, lambda r: r["forecast"]) < _squared(rows, lambda r: usual[r["pickup_quadrant"]])


def test_forecast_of_no_trips_is_zero(spark, sf0001):
    rows = demand.pickup_demand_forecast(reports.load_trips(spark, sf0001).limit(0)).collect()
    assert len(rows) == 672 and all(r["forecast"] == r["actual"] == 0 for r in rows)


def test_hotspots_are_the_means_of_their_pickups(spark, sf001):
    recorded = reports.load_trips(spark, sf001)
    spots = demand.pickup_hotspots(recorded).orderBy("hotspot").collect()
    inside = recorded.where("pickup_latitude between 40.4 and 41.0 and pickup_longitude between -74.3 and -73.7")
    points = np.array(inside.select("pickup_longitude", "pickup_latitude").collect())
    centres = np.array([[s["longitude"], s["latitude"]] for s in spots])
    scale = np.array([np.cos(np.radians(40.75)), 1])
    squares = (((points[:, None] - centres) * scale) ** 2).sum(axis=2)
    nearest = squares.argmin(axis=1)
    assert [s["hotspot"] for s in spots] == list(range(1, 21))
    assert [s["pickups"] for s in spots] == np.bincount(nearest, minlength=20).tolist() == sorted(np.bincount(nearest), reverse=True)
    for i, centre in enumerate(centres):
        assert np.abs(points[nearest == i].mean(axis=0) - centre).max() < 0.001
    assert squares.min(axis=1).sum() < 0.1 * (((points - points.mean(axis=0)) * scale) ** 2).sum()
    assert demand.pickup_hotspots(recorded.limit(0)).count() == 0


def test_correlations_match_numpy(spark, sf001):
    found = trips.feature_correlations(spark, sf001).collect()
    rows = trips.prepared_trips(spark, sf001).select(*(F.col(c).cast("double") for c in trips.CORRELATED)).toPandas()
    assert len(found) == 66
    for r in found:
        a, b = rows[r["column_a"]], rows[r["column_b"]]
        if a.nunique() > 1 and b.nunique() > 1:
            assert r["correlation"] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)
        else:
            assert r["correlation"] is None


def test_history_keeps_each_record_once_and_loads_repeat_safely(spark, odd_dir, scratch):
    stored, undated = os.path.join(scratch, "history"), os.path.join(scratch, "undated")
    found = reports.trip_history(spark, odd_dir, stored, undated)
    sources = [reports.load_trips(spark, odd_dir), reports.load_csv_trips(spark, odd_dir),
               history.typed_raw_trips(trips.load_raw_trips(spark, odd_dir))]
    every = sources[0].unionByName(sources[1]).unionByName(sources[2])
    expected = every.where("tpep_pickup_datetime is not null").distinct().count()
    assert found.count() == expected == found.distinct().count() < every.count()
    assert found.where("pickup_date is distinct from to_date(tpep_pickup_datetime)").count() == 0
    apart = spark.read.parquet(undated).count()
    assert apart == sum(s.where("tpep_pickup_datetime is null").distinct().count() for s in sources) > 0
    assert reports.trip_history(spark, odd_dir, stored, undated).count() == expected
    assert spark.read.parquet(undated).count() == apart


def test_archive_does_not_depend_on_micro_batches_or_restarts(spark, odd_dir, scratch):
    messages = spark.read.parquet(os.path.join(odd_dir, "news_messages.parquet"))
    folder, run = os.path.join(scratch, "messages"), StreamRun(os.path.join(scratch, "views"), os.path.join(scratch, "checkpoint"))
    parts = messages.withColumn("part", F.pmod(F.col("offset"), F.lit(3)))
    for part in range(3):
        parts.where(F.col("part") == part).drop("part").write.mode("append").parquet(folder)
        stream = monitors.message_stream(spark, path=folder, max_files_per_trigger=1)
        found = archive_views(stream, run, os.path.join(scratch, "quarantine"))
    expected = monitors.views_batch(spark, odd_dir)
    assert as_multiset(spark_rows(found)) == as_multiset(spark_rows(expected))
    unusable = {r["outcome"]: r["count"] for r in spark.read.parquet(os.path.join(scratch, "quarantine")).groupBy("outcome").count().collect()}
    audit = {r["outcome"]: r["messages"] for r in monitors.event_decode_audit(spark, odd_dir).collect()}
    assert unusable == {k: v for k, v in audit.items() if k != "ok" and v}
