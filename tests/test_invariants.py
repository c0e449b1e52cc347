"""Agreements between reports, and model laws, over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterline.plans import models, reports, trips
from meterline.sources import read_table


def test_reports_agree_with_each_other(spark, sf001):
    rows = read_table(spark, sf001, "yellow_trips").count()
    routes = reports.route_report(spark, sf001).collect()
    assert sum(r["count"] for r in routes) == rows
    matrix = reports.route_matrix(spark, sf001).collect()
    assert sum(sum(v for k, v in r.asDict().items() if k != "pickup_quadrant") for r in matrix) == rows
    by_destination = {}
    for r in routes:
        by_destination[r["dropoff_quadrant"]] = by_destination.get(r["dropoff_quadrant"], 0) + r["count"]
    tips = {r["dropoff_quadrant"]: r["trip_count"] for r in reports.tip_distribution_report(spark, sf001).collect()}
    assert tips == by_destination
    weekday = reports.weekday_income_report(spark, sf001).collect()
    assert sum(r["trip_count"] for r in weekday) == rows
    income = sum(r["total_income"] or 0.0 for r in reports.destination_income_report(spark, sf001).collect())
    table_total = read_table(spark, sf001, "yellow_trips").agg(F.sum("total_amount")).first()[0]
    assert income == pytest.approx(table_total, rel=1e-9)
    hourly = reports.hourly_pickups_report(spark, sf001).collect()
    known_vendor = read_table(spark, sf001, "yellow_trips").where(F.col("VendorID").isNotNull()).count()
    assert sum(r["pickup_count"] for r in hourly) == known_vendor


def test_cleaning_counts_add_up(spark, sf001):
    audit = trips.cleaning_audit(spark, sf001).first()
    assert audit["rows_kept"] + audit["rows_removed"] == audit["rows_loaded"]
    assert audit["rows_kept"] == trips.trip_preparation(spark, sf001).count()
    categories = trips.category_distribution(spark, sf001).collect()
    assert sum(r["count"] for r in categories) == audit["rows_kept"]


def test_split_is_disjoint_and_complete(spark, sf001):
    split = models.train_test_split(spark, sf001)
    prepared = trips.trip_preparation(spark, sf001)
    assert split.count() == prepared.count()
    assert {r["split"] for r in split.select("split").distinct().collect()} == {"train", "test"}


def test_every_model_beats_a_constant_predictor(spark, sf001):
    table = {r["model"]: r for r in models.model_comparison(spark, sf001).collect()}
    data = models.study_split(spark, sf001)
    try:
        positives = data.test.where(F.col("is_long_trip") == 1.0).count()
        majority = max(positives, data.sizes["test"] - positives) / data.sizes["test"]
    finally:
        data.release()
    for name, row in table.items():
        if row["task"] == "regression":
            assert row["r2"] > 0, name
        else:
            assert row["accuracy"] > majority and row["auc"] > 0.5, name


def test_income_matrix_and_demand_grid_add_up(spark, sf001):
    trips_df = read_table(spark, sf001, "yellow_trips")
    total = trips_df.agg(F.sum("total_amount")).first()[0]
    cells = reports.route_income_matrix(spark, sf001).collect()
    assert sum(sum(v for k, v in r.asDict().items() if k != "pickup_quadrant") for r in cells) == pytest.approx(total, rel=1e-9)
    grid = reports.weekday_hour_pickups(spark, sf001).collect()
    assert sum(r["trips"] for r in grid) == trips_df.count()
