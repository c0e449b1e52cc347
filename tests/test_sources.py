"""Trip CSV reading by position, and stored reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline import operators as ops
from meterline.schemas import ROUTE_REPORT_SCHEMA, TRIP_COLUMNS
from meterline.sources import raw_trips_from_lines, read_raw_trips, read_report, read_table, read_trips
from meterline.sources import trips_from_lines, write_report

HEADER = "vendor,pick,drop,pax,dist,plon,plat,rate,flag,dlon,dlat,pay,fare,extra,tax,tip,tolls,imp,total"
GOOD = "2,2015-02-03 10:05:27,2015-02-03 10:12:39,1,1.38,-73.997686,40.760599,1,N,-73.98407,40.74679,1,9.50,0.00,0.50,0.00,0.00,0.30,10.30"


def _lines(spark, texts, file_name="a.csv"):
    rows = [(file_name, i + 1, t) for i, t in enumerate([HEADER, *texts])]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_fields_bind_by_position_and_bad_fields_become_null(spark):
    lines = _lines(
        spark,
        [
            GOOD,
            GOOD.replace("2,2015", "1.0,2015", 1),
            GOOD.replace("2015-02-03 10:05:27", "2015-02-30 10:05:27", 1),
            GOOD.replace(",N,", ',"N",'),
            "2,2015-02-03 10:05:27",
            GOOD + ",",
            GOOD.replace(",1,1.38,", ",N/A,1.38,"),
        ],
    )
    rows = trips_from_lines(lines).collect()
    assert len(rows) == 7
    assert rows[0]["VendorID"] == 2 and rows[0]["total_amount"] == 10.30
    assert rows[0]["tpep_pickup_datetime"] == dt.datetime(2015, 2, 3, 10, 5, 27)
    assert rows[1]["VendorID"] is None and rows[1]["trip_distance"] == 1.38
    assert rows[2]["tpep_pickup_datetime"] is None and rows[2]["tpep_dropoff_datetime"] is not None
    assert rows[3]["store_and_fwd_flag"] == "N"
    assert rows[4]["VendorID"] == 2 and all(rows[4][c] is None for c in TRIP_COLUMNS[2:])
    assert rows[5]["total_amount"] == 10.30
    assert rows[6]["passenger_count"] is None and rows[6]["trip_distance"] == 1.38


def test_raw_lines_keep_time_text_as_written(spark):
    lines = _lines(spark, [GOOD.replace("2015-02-03 10:05:27", "2015-02-03T10:05:27", 1), GOOD.replace("2015-02-03 10:05:27", "", 1)])
    rows = raw_trips_from_lines(lines).collect()
    assert rows[0]["tpep_pickup_datetime"] == "2015-02-03T10:05:27"
    assert rows[1]["tpep_pickup_datetime"] is None


def test_headers_skipped_per_file(spark):
    lines = _lines(spark, [GOOD, GOOD], "a.csv").unionByName(_lines(spark, [GOOD], "b.csv"))
    assert trips_from_lines(lines).count() == 3


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_files_and_lines_read_alike(spark, request, scratch, tables):
    """Writing the CSV lines out as files and scanning them gives the same trips as parsing the lines."""
    lines = read_table(spark, request.getfixturevalue(tables), "trip_csv_lines")
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for name, group in lines.toPandas().sort_values("line_number").groupby("file_name"):
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(group["line"]) + "\n")
    from_files = read_trips(spark, folder)
    from_lines = trips_from_lines(lines)
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, from_lines.collect()))
    raw_files = read_raw_trips(spark, folder)
    assert raw_files.count() == from_lines.count()


def test_report_round_trip_keeps_rows_and_order(spark, sf001, scratch):
    report = ops.route_counts(ops.with_quadrants(read_table(spark, sf001, "yellow_trips")))
    path = write_report(report, os.path.join(scratch, "routes"))
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_report(spark, path, ROUTE_REPORT_SCHEMA)
    assert back.schema == ROUTE_REPORT_SCHEMA
    assert back.collect() == report.collect()


def test_report_folder_must_hold_exactly_one_csv(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with open(os.path.join(empty, "_SUCCESS"), "w"):
        pass
    with pytest.raises(ValueError):
        read_report(spark, empty, ROUTE_REPORT_SCHEMA)
    two = os.path.join(scratch, "two")
    os.makedirs(two)
    for i in range(2):
        with open(os.path.join(two, f"part-{i}.csv"), "w") as out:
            out.write("pickup_quadrant,dropoff_quadrant,count\nNE,NE,1\n")
    with pytest.raises(ValueError):
        read_report(spark, two, ROUTE_REPORT_SCHEMA)


def test_csv_route_counts_sum_to_data_lines(spark, sf001):
    lines = read_table(spark, sf001, "trip_csv_lines")
    data_lines = lines.where(F.col("line_number") > 1).count()
    total = ops.route_counts(ops.with_quadrants(trips_from_lines(lines))).agg(F.sum("count")).first()[0]
    assert total == data_lines


def test_report_folder_is_replaced_only_on_request(spark, scratch):
    report = spark.createDataFrame([("NE", "NE", 1)], ROUTE_REPORT_SCHEMA)
    path = write_report(report, os.path.join(scratch, "once"))
    with pytest.raises(Exception):
        write_report(report, path)
    newer = spark.createDataFrame([("SW", "NE", 2)], ROUTE_REPORT_SCHEMA)
    write_report(newer, path, replace=True)
    assert read_report(spark, path, ROUTE_REPORT_SCHEMA).collect() == newer.collect()


def test_preview_shows_some_of_the_trips(spark, sf0001):
    from meterline.plans.reports import trip_preview

    trips = read_table(spark, sf0001, "yellow_trips")
    shown = trip_preview(spark, sf0001)
    assert 0 < shown.count() <= 20 and shown.subtract(trips.select(shown.columns)).count() == 0
