"""Property tests: Spark expressions and operators against plain-Python statements of the rules."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.functions import haversine_miles, quadrant
from meterline.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

coordinate = st.one_of(
    st.none(),
    st.just(0.0),
    st.sampled_from([-73.98, 40.75, float("nan")]),
    st.floats(min_value=-180, max_value=180, allow_nan=False),
)


def _quadrant(lon, lat):
    if lon == 0 or lat == 0:
        return "Invalid"
    if lon is None or lat is None:
        return "Unknown"
    east = math.isnan(lon) or lon > -73.98
    north = math.isnan(lat) or lat > 40.75
    return ("N" if north else "S") + ("E" if east else "W")


@SETTINGS
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=30))
def test_quadrant_follows_the_rule(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    got = [r[0] for r in df.select(quadrant("lon", "lat")).collect()]
    assert got == [_quadrant(lon, lat) for lon, lat in points]


latitude = st.floats(min_value=-89.0, max_value=89.0, allow_nan=False)
longitude = st.floats(min_value=-180.0, max_value=180.0, allow_nan=False)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 3959 * math.asin(math.sqrt(min(a, 1.0)))


@SETTINGS
@given(st.lists(st.tuples(latitude, longitude, latitude, longitude), min_size=1, max_size=30))
def test_haversine_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_miles("a", "b", "c", "d")).collect()]
    for value, row in zip(got, rows):
        assert math.isclose(value, _haversine(*row), rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5).map(float))),
             min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_exact_quantiles_match_a_sort(spark, rows, partitions):
    fractions = [0.1, 0.25, 0.5, 0.9]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["_q"] for r in exact_quantiles(df, ["g"], "v", fractions, partitions=partitions).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {g: [sorted(vs)[max(1, math.ceil(p * len(vs))) - 1] for p in fractions] for g, vs in groups.items()}
    assert got == expected
