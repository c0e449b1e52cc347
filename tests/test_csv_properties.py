"""Property test: parsing trip CSV lines against a plain-Python statement of the binding rules.

The lines are made up for the test, including deliberately malformed fields.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from meterline.sources import trips_from_lines

INTS = {"VendorID", "passenger_count", "RatecodeID", "payment_type"}
TIMES = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
STRINGS = {"store_and_fwd_flag"}

int_text = st.one_of(st.integers(-50, 5000).map(str), st.sampled_from(["1.0", "two", "N/A", "+3", "-7"]))
time_text = st.one_of(
    st.datetimes(min_value=dt.datetime(2014, 1, 1), max_value=dt.datetime(2016, 12, 31)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["2015-02-30 10:00:00", "2015-02-03T10:05:27", "02/14/2015 08:15", "unknown",
                     "2015-02-03 25:61:00"]),
)
double_text = st.one_of(st.decimals(-1000, 1000, places=2, allow_nan=False).map(str), st.sampled_from(
    ["abc", "1.5", " 1.5", "1.5 ", "1.5d", "2f", "0x1p3", "1e2", "-.5", "3.", "NaN", "Infinity"]))
flag_text = st.sampled_from(["N", "Y", "n", '"N"', '"Y"', '"N\\"', '"a""b"', '"a,b"', "N\\"])


def _field(name):
    if name in INTS:
        base = int_text
    elif name in TIMES:
        base = time_text
    elif name in STRINGS:
        base = flag_text
    else:
        base = double_text
    return st.one_of(st.just(""), base)


line = st.tuples(*[_field(c) for c in TRIP_COLUMNS]).flatmap(
    lambda fields: st.tuples(st.just(list(fields)), st.integers(1, 19), st.booleans())
).map(lambda t: ",".join(t[0][: t[1]]) + ("," if t[2] else ""))


def _expected(text):
    fields = next(csv.reader([text]))[:19]
    fields += [None] * (19 - len(fields))
    row = []
    for name, f in zip(TRIP_COLUMNS, fields):
        if f is None or f == "":
            row.append(None)
        elif name in INTS:
            row.append(int(f) if re.fullmatch(r"[+-]?[0-9]+", f) and -2**31 <= int(f) < 2**31 else None)
        elif name in TIMES:
            ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", f)
            try:
                row.append(dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S") if ok else None)
            except ValueError:
                row.append(None)
        elif name in STRINGS:
            row.append(f)
        else:
            row.append(float(f) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", f) else None)
    return tuple(row)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=20))
def test_lines_bind_by_position_with_the_stated_rules(spark, texts):
    rows = [("f.csv", 1, ",".join(TRIP_COLUMNS))] + [("f.csv", i + 2, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    got = [tuple(r) for r in trips_from_lines(lines, TRIP_SCHEMA).orderBy("VendorID").collect()]
    want = [_expected(t) for t in texts]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
