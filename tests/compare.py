"""Comparing Spark results with DuckDB reference results, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, Row

REFERENCE_TABLES = ("yellow_trips", "trip_records_raw", "trip_csv_lines", "news_messages", "trip_scenarios")


def normalize(value, digits: int = 9):
    """A comparable form of one value: floats to ``digits`` significant digits, UTC-naive times,
    structs and dicts to tuples."""
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def spark_rows(df: DataFrame, digits: int = 9) -> list[tuple]:
    return [tuple(normalize(v, digits) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, tables_dir: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in REFERENCE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = [tuple(normalize(v, digits) for v in row) for row in cur.fetchall()]
    con.close()
    return columns, rows


def as_multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
