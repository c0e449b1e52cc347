"""The rank of articles on readers' paths, and ranges of predicted durations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.ml import ranges
from meterline.operators import paths
from meterline.plans import models, monitors, trips
from meterline.ml.split import train_test


def plain_rank(rows):
    views, steps = defaultdict(list), Counter()
    for user, article, at in rows:
        views[user].append((at, article))
    for seen in views.values():
        seen.sort()
        for (before, a), (after, b) in zip(seen, seen[1:]):
            steps[a, b] += (after - before).total_seconds() <= 1800 and a != b
    names = sorted({article for _, article, _ in rows})
    at = {name: i for i, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for (a, b), n in steps.items():
        moves[at[a], at[b]] = n
    arrivals, leaving = moves.sum(axis=0), moves.sum(axis=1, keepdims=True)
    moves = np.where(leaving > 0, 0.15 / len(names) + 0.85 * moves / np.maximum(leaving, 1), 1 / len(names))
    score = np.full(len(names), 1 / len(names))
    for _ in range(200):
        score = score @ moves
    return {name: (int(arrivals[i]), score[i]) for name, i in at.items()}


def test_path_rank_matches_a_dense_matrix(spark, odd_dir):
    views = monitors.views_batch(spark, odd_dir)
    found = {row["article_id"]: (row["arrivals"], row["score"]) for row in monitors.article_path_rank(spark, odd_dir).collect()}
    known = views.where("user_id is not null and article_id is not null").select("user_id", "article_id", "event_time")
    expected = plain_rank([tuple(row) for row in known.collect()])
    assert {name: n for name, (n, _) in found.items()} == {name: n for name, (n, _) in expected.items()}
    assert sum(score for _, score in found.values()) == pytest.approx(1)
    assert max(abs(found[name][1] - expected[name][1]) for name in expected) < 1e-5
    assert paths.article_path_rank(views.limit(0)).count() == 0


def test_articles_that_no_path_leads_to_share_the_lowest_rank(spark):
    views = spark.createDataFrame([("u", "a", 0), ("u", "b", 29), ("u", "b", 31), ("u", "c", 62), ("v", "d", 0), (None, "e", 1)],
                                  "user_id string, article_id string, minute int")
    timed = views.withColumn("event_time", F.timestamp_seconds(F.lit(1_762_128_000) + F.col("minute") * 60))
    rows = {row["article_id"]: row for row in paths.article_path_rank(timed).collect()}
    assert {name: row["arrivals"] for name, row in rows.items()} == {"a": 0, "b": 1, "c": 0, "d": 0}
    assert rows["a"]["score"] == rows["c"]["score"] == rows["d"]["score"] < rows["b"]["score"]


def test_ranges_hold_nine_of_ten_durations(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    found = models.duration_ranges(spark, tables).toPandas()
    train, test = train_test(models.split_prepared(trips.prepared_trips(spark, tables)))
    assert len(found) == test.count() > 5000
    minutes, low, high = found["trip_duration_minutes"], found["lower_minutes"], found["upper_minutes"]
    assert ((0 <= low) & (low <= found["predicted_minutes"]) & (found["predicted_minutes"] <= high) & (high <= 180)).all()
    assert 0.88 <= ((low <= minutes) & (minutes <= high)).mean() <= 0.92
    fifth, last = train.agg(F.percentile("trip_duration_minutes", F.array(F.lit(0.05), F.lit(0.95)))).first()[0]
    assert (high - low).mean() < last - fifth


def test_ranges_from_few_trips_are_unbounded(spark):
    few = spark.createDataFrame([(10.0, 12.0)] * 5, "trip_duration_minutes double, prediction double")
    assert ranges.relative_error(few) is None and ranges.relative_error(few.limit(0)) is None
    row = ranges.with_ranges(few.withColumnRenamed("prediction", "predicted_minutes"), None).first()
    assert (row["lower_minutes"], row["upper_minutes"]) == (0, 180)
