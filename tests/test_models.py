"""Features, split, metrics and model laws."""

from __future__ import annotations

import datetime as dt
import random
import threading

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from meterline.ml.features import feature_names, feature_table, fit_features
from meterline.ml.metrics import classification_metrics, regression_metrics, roc_auc
from meterline.ml.models import ModelSpec, TreeSize, fit_models, forest_duration, model_specs, tune_forest
from meterline.ml.split import assign_split
from meterline.plans import models as jobs
from meterline.plans.trips import prepared_trips


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1.0]
    neg = [s for s, y in zip(scores, labels) if y != 1.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(round(rng.gauss(1.0 if y else 0.0, 1.0), 2), float(y)) for y in (rng.random() < 0.4 for _ in range(3000))]
    rows += [(0.5, 1.0), (0.5, 0.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "score double, y double")
    got = roc_auc(df, "score", "y", bins=1000).first()
    clean = [(s, y) for s, y in rows if s is not None]
    assert got["rows"] == len(clean)
    assert got["auc"] == pytest.approx(_brute_auc(*zip(*clean)), abs=0.005)
    negated = roc_auc(df.withColumn("score", -F.col("score")), "score", "y").first()["auc"]
    assert negated == pytest.approx(1 - got["auc"], abs=0.005)


def test_roc_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.2, 1.0)], "score double, y double")
    assert roc_auc(df, "score", "y").first()["auc"] is None


def test_metrics_agree_with_spark_evaluators(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 1)), float(rng.randint(0, 1)), rng.uniform(0, 50), rng.uniform(0, 50)) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, prediction double, y double, p double")
    cls = classification_metrics(df, "label", "prediction").first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert cls["accuracy"] == pytest.approx(ev.evaluate(df, {ev.metricName: "accuracy"}))
    assert cls["weighted_precision"] == pytest.approx(ev.evaluate(df, {ev.metricName: "weightedPrecision"}))
    assert cls["weighted_recall"] == pytest.approx(cls["accuracy"])
    assert cls["weighted_f1"] == pytest.approx(ev.evaluate(df, {ev.metricName: "f1"}))
    reg = regression_metrics(df, "y", "p").first()
    rev = RegressionEvaluator(labelCol="y", predictionCol="p")
    for name in ("rmse", "mae", "r2"):
        assert reg[name] == pytest.approx(rev.evaluate(df, {rev.metricName: name}))


def test_never_predicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    row = classification_metrics(df, "label", "prediction").first()
    assert row["accuracy"] == pytest.approx(2 / 3)
    assert row["weighted_precision"] == pytest.approx(2 / 3 * 2 / 3)


def test_regression_metrics_edge_cases(spark):
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "y double, p double")
    row = regression_metrics(const, "y", "p").first()
    assert row["r2"] is None and row["rmse"] == pytest.approx(1.0)
    empty = regression_metrics(const.where("false"), "y", "p").first()
    assert empty["rows"] == 0 and empty["rmse"] is None and empty["r2"] is None


def test_split_is_reproducible_and_independent_of_partitioning(spark):
    df = spark.range(20000).select((F.col("id") * 7).alias("a"), (F.col("id") % 13).alias("b"))
    one = assign_split(df.coalesce(1), 0.7, 42)
    many = assign_split(df.repartition(7), 0.7, 42)
    a = {(r["a"], r["split"]) for r in one.collect()}
    b = {(r["a"], r["split"]) for r in many.collect()}
    assert a == b
    share = sum(1 for _, s in a if s == "train") / len(a)
    assert abs(share - 0.7) < 0.01


def test_feature_vector_slots_and_unseen_day_part(spark, sf001):
    prepared = prepared_trips(spark, sf001)
    model = fit_features(prepared.where(F.col("hour_category") != "Night"))
    names = feature_names(model)
    assert names[:2] == ["pickup_hour", "pickup_day_of_week"] and len(names) == 14
    night = feature_table(model, prepared.where(F.col("hour_category") == "Night").limit(5)).collect()
    assert night and all(sum(r["features"][11:]) == 0.0 for r in night)
    full = feature_table(fit_features(prepared), prepared)
    sizes = {len(r["features"]) for r in full.select("features").collect()}
    assert sizes == {15}
    assert full.count() == prepared.count()


def test_linear_model_matches_least_squares(spark, sf001):
    data = jobs.study_split(spark, sf001)
    try:
        from meterline.ml.models import linear_duration

        model = linear_duration().fit(data.train)
        train = data.train.select("features", "trip_duration_minutes").collect()
        x = np.array([list(r["features"]) for r in train])
        y = np.array([r["trip_duration_minutes"] for r in train])
        design = np.hstack([x, np.ones((len(x), 1))])
        coef, *_ = np.linalg.lstsq(design, y, rcond=None)
        test = data.test.select("features").limit(50).collect()
        tx = np.hstack([np.array([list(r["features"]) for r in test]), np.ones((len(test), 1))])
        expected = tx @ coef
        got = [r["prediction"] for r in model.transform(data.test.limit(50)).collect()]
        assert np.allclose(got, expected, rtol=1e-4, atol=1e-3)
    finally:
        data.release()


def test_model_comparison_laws(spark, sf0001):
    table = jobs.model_comparison(spark, sf0001)
    rows = {r["model"]: r for r in table.collect()}
    assert len(rows) == 6
    assert len({r["test_rows"] for r in rows.values()}) == 1
    for task in ("regression", "classification"):
        assert sum(1 for r in rows.values() if r["task"] == task and r["is_best"]) == 1
    for r in rows.values():
        if r["task"] == "regression":
            assert 0 <= r["mae"] <= r["rmse"] and r["r2"] <= 1
            assert r["accuracy"] is None
        else:
            assert r["weighted_recall"] == pytest.approx(r["accuracy"])
            assert all(0 <= r[k] <= 1 for k in ("accuracy", "weighted_precision", "weighted_f1", "auc"))
            assert r["rmse"] is None


def test_scenarios_are_scored_within_training_range(spark, sf001):
    pipeline, forest, _ = jobs.fit_duration_forest(spark, sf001)
    scenarios = spark.createDataFrame(
        [
            (1, 13, 4, 3, 1.1, -73.97, 40.78, -73.96, 40.77),
            (2, 24, 1, 0, 6.0, -73.99, 40.72, -73.92, 40.76),
            (3, 5, 7, 2, None, -73.97, 40.78, -73.96, 40.77),
        ],
        "scenario_id long, pickup_hour int, pickup_day_of_week int, passenger_count int, trip_distance double, "
        "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double",
    )
    got = {r["scenario_id"]: r["predicted_minutes"] for r in jobs.score_scenarios(scenarios, pipeline, forest).collect()}
    assert set(got) == {1, 2}
    assert all(0 < v < 180 for v in got.values())


def test_batch_scoring_uses_typed_times(spark, sf0001):
    scored = jobs.batch_duration_scoring(spark, sf0001)
    rows = scored.collect()
    assert rows and all(0 < r["actual_minutes"] < 180 and 0 < r["predicted_minutes"] < 180 for r in rows)
    first = rows[0]
    minutes = (first["tpep_dropoff_datetime"] - first["tpep_pickup_datetime"]) / dt.timedelta(minutes=1)
    assert first["actual_minutes"] == pytest.approx(minutes)


def test_stepwise_features_match_the_pipeline(spark, sf0001):
    from meterline.ml.features import assemble_features, encode_categories, index_categories

    prepared = prepared_trips(spark, sf0001)
    stepwise = assemble_features(encode_categories(index_categories(prepared)))
    piped = fit_features(prepared).transform(prepared)
    a = sorted(tuple(r["features"].toArray()) for r in stepwise.select("features").collect())
    b = sorted(tuple(r["features"].toArray()) for r in piped.select("features").collect())
    assert a == b


def test_stored_duration_model_scores_like_the_fitted_one(spark, sf0001, scratch):
    import os

    from meterline.sources import read_table

    pipeline, forest, _ = jobs.fit_duration_forest(spark, sf0001)
    path = jobs.save_duration_model(pipeline, forest, os.path.join(scratch, "duration-model"))
    loaded_pipeline, loaded_forest = jobs.load_duration_model(path)
    trips = read_table(spark, sf0001, "yellow_trips")
    fitted = jobs.score_typed_trips(trips, pipeline, forest).collect()
    loaded = jobs.score_typed_trips(trips, loaded_pipeline, loaded_forest).collect()
    assert fitted == loaded and len(fitted) > 0


def test_exact_roc_area_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(round(rng.gauss(1.0 if y else 0.0, 1.0), 1), float(y)) for y in (rng.random() < 0.3 for _ in range(2000))]
    rows += [(0.5, 1.0), (0.5, 0.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "score double, y double")
    clean = [(s, y) for s, y in rows if s is not None]
    exact = _brute_auc(*zip(*clean))
    for parts in ("1", "5", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            got = roc_auc(df, "score", "y", bins=0).first()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got["rows"] == len(clean)
        assert got["auc"] == pytest.approx(exact, abs=1e-12)


def test_exact_roc_area_edge_cases(spark):
    one_class = spark.createDataFrame([(0.1, 1.0), (0.2, 1.0)], "score double, y double")
    assert roc_auc(one_class, "score", "y", bins=0).first()["auc"] is None
    empty = one_class.where("false")
    row = roc_auc(empty, "score", "y", bins=0).first()
    assert row["rows"] == 0 and row["auc"] is None
    ties = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "score double, y double")
    assert roc_auc(ties, "score", "y", bins=0).first()["auc"] == 0.5


def test_exact_roc_area_of_many_scores_is_stable(spark):
    df = spark.range(300_000, numPartitions=5).selectExpr(
        "xxhash64(id) / 1e9D as score", "if(pmod(xxhash64(id, 1), 9) < 3 + signum(xxhash64(id)), 1.0, 0.0) as y")
    pdf = df.toPandas()
    ranks, positive = pdf["score"].rank(), pdf["y"] == 1.0
    n_pos, n_neg = int(positive.sum()), int((~positive).sum())
    area = (ranks[positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8", "8", "21"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert roc_auc(df, "score", "y").first()["auc"] == pytest.approx(area, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_training_share_holds_when_one_record_fills_the_table(spark):
    df = spark.range(12_000).selectExpr("if(id < 2000, -1, id) as a", "if(id < 2000, null, 'x') as b")
    sizes = [
        {r["split"]: r["count"] for r in assign_split(d, 0.7, 42).groupBy("split").count().collect()}
        for d in (df.coalesce(1), df.repartition(7))
    ]
    assert sizes[0] == sizes[1] and sum(sizes[0].values()) == 12_000
    assert abs(sizes[0]["train"] / 12_000 - 0.7) < 0.01


def test_feature_table_has_a_slot_for_every_day_part(spark, sf0001, monkeypatch):
    """A day part that only a few trips have may end in the test rows alone."""
    prepared = prepared_trips(spark, sf0001)
    rare = prepared.limit(1).withColumn("hour_category", F.lit("Rare hour"))
    monkeypatch.setattr(jobs, "prepared_trips", lambda *_: prepared.union(rare))
    table = jobs.feature_table(spark, sf0001)
    parts = prepared.select("hour_category").distinct().count() + 1
    assert table.select("hour_category_index").distinct().count() == parts


def test_forest_importances_rank_named_slots(spark, sf0001):
    rows = jobs.forest_importances(spark, sf0001).collect()
    values = [r["importance"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert sum(values) == pytest.approx(1.0) and values == sorted(values, reverse=True)
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
    assert len({r["name"] for r in rows}) == len(rows)


def test_preparation_tells_its_counts(spark, sf0001, capsys, caplog):
    from meterline.plans import trips

    caplog.set_level("WARNING", "meterline")
    kept = trips.trip_preparation(spark, sf0001).count()
    assert f"{kept} kept" in capsys.readouterr().out


def test_study_carries_the_counts_of_its_steps(spark, sf0001):
    from meterline.plans.trips import cleaning_audit

    rows = jobs.duration_model_study(spark, sf0001).collect()
    audit = cleaning_audit(spark, sf0001).first()
    assert len(rows) == 6 and sum(r["is_best"] for r in rows) == 2
    for r in rows:
        assert (r["rows_loaded"], r["rows_kept"]) == (audit["rows_loaded"], audit["rows_kept"])
        assert r["train_rows"] + r["test_rows"] == r["rows_kept"] and r["scenarios_scored"] > 0


def test_forest_size_is_chosen_on_training_rows(spark, sf0001):
    data = jobs.study_split(spark, sf0001)
    small = [TreeSize(3, 2), TreeSize(2, 4), TreeSize(2, 2)]
    rows = tune_forest(data.train, data.test, small)
    assert [(r["trees"], r["depth"]) for r in rows] == [(2, 2), (2, 4), (3, 2)]
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["cv_rmse"] == min(r["cv_rmse"] for r in rows) > 0
    assert best[0]["test_rows"] == data.test.count() and 0 < best[0]["test_r2"] <= 1
    assert all("test_rmse" not in r for r in rows if not r["is_best"])
    other = tune_forest(data.train, data.test.limit(5), small)
    assert [r["cv_rmse"] for r in other] == pytest.approx([r["cv_rmse"] for r in rows])
    data.release()


def test_models_of_one_study_are_fitted_side_by_side(spark):
    """Each of the two fits ends only once the other has started."""
    both = threading.Barrier(2, timeout=30)

    class Waiting:
        def fit(self, train):
            both.wait()
            return train.count()

    specs = [ModelSpec(name, "regression", Waiting) for name in ("b", "a")]
    assert list(fit_models(specs, spark.range(3)).items()) == [("b", 3), ("a", 3)]


def test_forests_of_a_study_have_the_trees_of_a_plain_forest(spark, sf0001):
    data = jobs.study_split(spark, sf0001)
    size = TreeSize(5, 6)
    spec = next(s for s in model_specs(forest=size) if s.name == "Random_Forest")
    assert spec.build().getCacheNodeIds()
    trees = [forest.fit(data.train).toDebugString.split("\n", 1)[1] for forest in (spec.build(), forest_duration(size))]
    assert trees[0] == trees[1]
    data.release()
