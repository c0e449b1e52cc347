"""Boundary and NULL rules of the trip expressions and operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from meterline import operators as ops
from meterline.functions import haversine_miles, hour_category, quadrant
from meterline.schemas import RAW_TRIP_SCHEMA, TRIP_SCHEMA


def _quadrants(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    return [r[0] for r in df.select(quadrant("lon", "lat")).collect()]


def test_quadrant_lines_go_west_and_south(spark):
    points = [(-73.98, 40.75), (-73.97, 40.75), (-73.98, 40.76), (10.0, 50.0)]
    assert _quadrants(spark, points) == ["SW", "SE", "NW", "NE"]


def test_quadrant_zero_is_tested_before_null(spark):
    points = [(0.0, 40.7), (None, 0.0), (None, 40.7), (-73.9, None)]
    assert _quadrants(spark, points) == ["Invalid", "Invalid", "Unknown", "Unknown"]


def test_hour_category_bounds_are_inclusive(spark):
    hours = [5, 6, 12, 13, 18, 19, 22, 23, None, 24]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(hour_category("h")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night", "Night"]


def test_haversine_known_distances(spark):
    rows = [
        (40.0, -73.0, 40.0, -73.0),
        (40.0, -73.0, 41.0, -73.0),
        (0.0, 0.0, 0.0, 180.0),
        (40.0, None, 41.0, -73.0),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_miles("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(69.0976, abs=1e-3)
    assert got[2] == pytest.approx(math.pi * 3959, abs=1e-6)
    assert got[2] == pytest.approx(12437.57, abs=0.01)
    assert got[3] is None


def _raw_trip(pickup, dropoff, passengers=1, distance=2.0, plat=40.75, plon=-73.98, dlat=40.76, dlon=-73.97):
    row = dict.fromkeys(RAW_TRIP_SCHEMA.fieldNames())
    row.update(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, passenger_count=passengers,
               trip_distance=distance, pickup_latitude=plat, pickup_longitude=plon, dropoff_latitude=dlat,
               dropoff_longitude=dlon)
    return tuple(row[f] for f in RAW_TRIP_SCHEMA.fieldNames())


def _after(minutes):
    start = dt.datetime(2016, 3, 1, 10, 0, 0)
    return start.strftime("%Y-%m-%d %H:%M:%S"), (start + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")


def test_plausibility_filter_bounds(spark):
    keep = [
        _raw_trip(*_after(5), passengers=6),
        _raw_trip(*_after(5), plat=40.4, dlat=41.0),
        _raw_trip(*_after(5), plon=-74.3, dlon=-73.7),
    ]
    drop = [
        _raw_trip(*_after(0)),
        _raw_trip(*_after(180)),
        _raw_trip(*_after(5), passengers=0),
        _raw_trip(*_after(5), passengers=7),
        _raw_trip(*_after(5), distance=0.0),
        _raw_trip(*_after(5), distance=50.0),
        _raw_trip(*_after(5), plat=None),
        _raw_trip(*_after(5), distance=float("nan")),
        _raw_trip("2016-03-01T10:00:00", "2016-03-01 10:05:00"),
        _raw_trip("2016-03-01 10:00:00.5", "2016-03-01 10:05:00"),
        _raw_trip(" 2016-03-01 10:00:00", "2016-03-01 10:05:00"),
        _raw_trip("NULL", "2016-03-01 10:05:00"),
        _raw_trip("0000-00-00 00:00:00", "2016-03-01 10:05:00"),
    ]
    raw = spark.createDataFrame(keep + drop, RAW_TRIP_SCHEMA)
    assert ops.prepare_trips(raw).count() == len(keep)
    audit = ops.cleaning_audit(raw).first()
    assert (audit["rows_loaded"], audit["rows_kept"], audit["rows_removed"]) == (len(keep) + len(drop), len(keep), len(drop))


def test_duration_classes_disagree_on_purpose(spark):
    raw = spark.createDataFrame([_raw_trip(*_after(m)) for m in (10, 20, 25, 30, 31)], RAW_TRIP_SCHEMA)
    got = [(r["trip_category"], r["is_long_trip"]) for r in ops.prepare_trips(raw).orderBy("trip_duration_minutes").collect()]
    assert got == [("Short", 0.0), ("Medium", 0.0), ("Medium", 1.0), ("Medium", 1.0), ("Long", 1.0)]


def test_prepared_columns_and_calendar_parts(spark):
    raw = spark.createDataFrame([_raw_trip("2016-03-13 19:41:49", "2016-03-13 20:01:32")], RAW_TRIP_SCHEMA)
    row = ops.prepare_trips(raw).first()
    assert row["pickup_hour"] == 19 and row["pickup_day_of_week"] == 1 and row["is_weekend"] == 1
    assert row["pickup_month"] == 3 and row["pickup_day_of_year"] == 73
    assert row["hour_category"] == "Evening"
    assert row["trip_duration_minutes"] == pytest.approx(19.716666666, abs=1e-6)


def _typed_trip(**values):
    row = dict.fromkeys(TRIP_SCHEMA.fieldNames())
    row.update(values)
    return tuple(row[f] for f in TRIP_SCHEMA.fieldNames())


def test_hourly_pickups_counts_known_vendors_only(spark):
    t = dt.datetime(2015, 1, 5, 8, 10)
    trips = spark.createDataFrame(
        [
            _typed_trip(VendorID=1, tpep_pickup_datetime=t, trip_distance=1.0, total_amount=5.0),
            _typed_trip(VendorID=2, tpep_pickup_datetime=t, trip_distance=2.0, total_amount=7.0),
            _typed_trip(VendorID=None, tpep_pickup_datetime=t, trip_distance=9.0, total_amount=9.0),
        ],
        TRIP_SCHEMA,
    )
    for method in ("distributed", "sketch"):
        row = ops.hourly_pickups(trips, method=method).first()
        assert row["pickup_hour"] == 8 and row["pickup_count"] == 2
        assert row["distance_p90"] == 9.0
        assert row["price_stddev"] == pytest.approx(2.0)


def test_tip_distribution_ratio_skips_zero_fares(spark):
    rows = [(1.0, 10.0), (6.0, 20.0), (2.0, 0.0)]
    trips = spark.createDataFrame(
        [_typed_trip(tip_amount=t, fare_amount=f, dropoff_longitude=-73.9, dropoff_latitude=40.8) for t, f in rows],
        TRIP_SCHEMA,
    )
    row = ops.tip_distribution(ops.with_quadrants(trips)).first()
    assert row["dropoff_quadrant"] == "NE"
    assert row["tip_percentage"] == pytest.approx(0.2)
    assert row["avg_tip"] == pytest.approx(3.0)
    assert row["trip_count"] == 3


def test_tip_skewness_is_population_form(spark):
    trips = spark.createDataFrame(
        [_typed_trip(tip_amount=t, dropoff_longitude=0.0) for t in (1.0, 2.0, 3.0, 10.0)], TRIP_SCHEMA
    )
    row = ops.tip_distribution(ops.with_quadrants(trips)).first()
    assert row["tip_skewness"] == pytest.approx(1.018234, abs=1e-6)
    assert row["tip_variance"] == pytest.approx(16.666667, abs=1e-6)


def test_single_and_constant_tips_give_null_shape(spark):
    trips = spark.createDataFrame(
        [_typed_trip(tip_amount=1.0, dropoff_longitude=0.0)]
        + [_typed_trip(tip_amount=2.0, dropoff_longitude=-73.9, dropoff_latitude=40.8) for _ in range(3)],
        TRIP_SCHEMA,
    )
    rows = {r["dropoff_quadrant"]: r for r in ops.tip_distribution(ops.with_quadrants(trips)).collect()}
    assert rows["Invalid"]["tip_variance"] is None and rows["Invalid"]["tip_skewness"] is None
    assert rows["NE"]["tip_variance"] == 0.0 and rows["NE"]["tip_skewness"] is None


def test_exact_median_is_an_observed_value(spark):
    t = dt.datetime(2015, 1, 5, 8, 10)
    trips = spark.createDataFrame(
        [_typed_trip(tpep_pickup_datetime=t, total_amount=v) for v in (1.0, 2.0, 3.0, 10.0)], TRIP_SCHEMA
    )
    for method in ("distributed", "sketch"):
        row = ops.weekday_income(ops.with_weekday_name(trips), method=method).first()
        assert (row["income_q1"], row["income_median"], row["income_q3"]) == (1.0, 2.0, 3.0)


def test_route_matrix_gives_destination_only_labels_a_row(spark):
    trips = spark.createDataFrame(
        [_typed_trip(pickup_longitude=-73.9, pickup_latitude=40.8, dropoff_longitude=0.0, dropoff_latitude=40.7)],
        TRIP_SCHEMA,
    )
    rows = {r["pickup_quadrant"]: r.asDict() for r in ops.route_matrix(ops.with_quadrants(trips)).collect()}
    assert set(rows) == {"NE", "Invalid"}
    assert rows["NE"]["Invalid"] == 1
    assert sum(rows["Invalid"][k] for k in rows["Invalid"] if k != "pickup_quadrant") == 0


def test_weekday_order_puts_null_first(spark):
    df = spark.createDataFrame([(d,) for d in ["Sunday", None, "Monday", "Friday"]], "day_of_week string")
    assert [r[0] for r in ops.order_by_weekday(df).collect()] == [None, "Monday", "Friday", "Sunday"]


def test_top_by_breaks_ties_by_keys(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3)], "k string, count long")
    assert [r["k"] for r in ops.top_by(df, "count", ["k"]).collect()] == ["c", "a", "b"]


def test_stepwise_derivations_match_the_combined_one(spark):
    raw = spark.createDataFrame([_raw_trip("2016-03-13 19:41:49", "2016-03-13 20:01:32"),
                                 _raw_trip("2016-03-14 07:00:00", "2016-03-14 07:30:00", plat=None)], RAW_TRIP_SCHEMA)
    timed = ops.parse_trip_times(raw)
    stepwise = ops.with_haversine(ops.with_weekend_flag(ops.with_hour_category(ops.with_calendar_parts(ops.with_duration(timed)))))
    combined = ops.with_trip_features(timed)
    columns = ["trip_duration_minutes", "pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_day_of_year",
               "hour_category", "is_weekend", "calculated_distance"]
    assert stepwise.select(columns).collect() == combined.select(columns).collect()
