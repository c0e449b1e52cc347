"""Property test: event-time parsing against a plain-Python statement of the ISO-8601 rule."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.functions import iso_event_time

instant = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 12, 31))
offset_minutes = st.integers(-14 * 60, 14 * 60).map(lambda m: m - m % 15)


@st.composite
def iso_text(draw):
    t = draw(instant)
    sep = draw(st.sampled_from(["T", " "]))
    digits = draw(st.integers(0, 6))
    frac = "" if digits == 0 else "." + f"{t.microsecond:06d}"[:digits]
    zone_kind = draw(st.sampled_from(["Z", "offset", "none"]))
    if zone_kind == "Z":
        zone, delta = "Z", dt.timedelta(0)
    elif zone_kind == "offset":
        m = draw(offset_minutes)
        zone = f"{'+' if m >= 0 else '-'}{abs(m) // 60:02d}:{abs(m) % 60:02d}"
        delta = dt.timedelta(minutes=m)
    else:
        zone, delta = "", dt.timedelta(0)
    text = t.strftime("%Y-%m-%d") + sep + t.strftime("%H:%M:%S") + frac + zone
    micro = int((f"{t.microsecond:06d}"[:digits]).ljust(6, "0")) if digits else 0
    expected = t.replace(microsecond=micro) - delta
    return text, expected


junk = st.one_of(
    st.integers(1_600_000_000, 1_800_000_000).map(lambda s: (str(s), None)),
    instant.map(lambda t: (t.strftime("%Y-%m-%d"), None)),
    instant.map(lambda t: (" " + t.strftime("%Y-%m-%d %H:%M:%S"), None)),
    st.sampled_from([("n/a", None), ("NaN", None), ("", None), ("2025-13-01T00:00:00Z", None)]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(iso_text(), junk), min_size=1, max_size=30))
def test_event_times_follow_the_iso_rule(spark, cases):
    df = spark.createDataFrame([(text,) for text, _ in cases], "ts string")
    got = [r[0] for r in df.select(iso_event_time("ts")).collect()]
    assert got == [expected for _, expected in cases]
