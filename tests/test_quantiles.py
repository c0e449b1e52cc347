"""Distributed exact quantiles against a brute-force sort, with a hot group spanning partitions."""

from __future__ import annotations

import math
import random

import pytest

from meterline.operators.quantiles import exact_quantiles, with_exact_quantiles

FRACTIONS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _brute(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(p * len(ordered))) - 1]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_matches_brute_force_with_a_hot_group(spark, partitions):
    rng = random.Random(partitions)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(g, float(rng.randint(-50, 50))) for g in ("a", "b", "c") for _ in range(rng.randint(1, 40))]
    rows += [(None, 1.0), (None, 5.0), (None, 5.0), ("empty", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r["_q"] for r in exact_quantiles(df, ["g"], "v", FRACTIONS, partitions=partitions).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == [_brute(values, p) for p in FRACTIONS], g


def test_groups_without_values_get_null(spark):
    df = spark.createDataFrame([("x", 1.0), ("y", None)], "g string, v double")
    agg = df.groupBy("g").count()
    got = {r["g"]: r["_q"] for r in with_exact_quantiles(agg, df, ["g"], "v", [0.5]).collect()}
    assert got == {"x": [1.0], "y": None}


def test_two_key_groups(spark):
    rows = [(a, b, float(v)) for a in range(3) for b in range(2) for v in range(a * 10 + b + 1)]
    df = spark.createDataFrame(rows, "a int, b int, v double")
    got = {(r["a"], r["b"]): r["_q"][0] for r in exact_quantiles(df, ["a", "b"], "v", [0.5], partitions=4).collect()}
    for (a, b), q in got.items():
        n = a * 10 + b + 1
        assert q == float(max(1, math.ceil(0.5 * n)) - 1)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quantiles_of_a_million_values_match_a_sort(spark, reuse):
    """Also when Spark computes a shuffle twice: buckets must not depend on how rows are dealt out."""
    df = spark.range(1_000_000, numPartitions=7).selectExpr("id % 2 as g", "pmod(xxhash64(id), 1000003) / 7.0D as v")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r["g"]: r["_q"] for r in exact_quantiles(df, ["g"], "v", [0.001, 0.5, 0.9], partitions=13).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    pdf = df.toPandas()
    for group, values in pdf.groupby("g")["v"]:
        ordered = values.sort_values().to_numpy()
        assert got[group] == [ordered[math.ceil(p * len(ordered)) - 1] for p in (0.001, 0.5, 0.9)]
