"""Bootstrapped model scores against resamples that are really built."""

from __future__ import annotations

import numpy as np
import pytest

from meterline.ml import confidence
from meterline.ml import models as mdl
from meterline.plans import models


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    data = models.study_split(spark, sf001)
    small = mdl.TreeSize(3, 3)
    yield data, {spec.name: (spec.task, spec.build().fit(data.train)) for spec in mdl.model_specs(small, small)}
    data.release()


def test_intervals_hold_the_scores_and_shares_add_up(spark, fitted):
    data, found = fitted
    rows = confidence.model_confidence(data.test, found, resamples=200)
    assert {row["model"] for row in rows} == set(found)
    for row in rows:
        task, model = found[row["model"]]
        score = mdl.score_regression if task == "regression" else mdl.score_classification
        assert row["value"] == pytest.approx(score(model, data.test)[row["metric"]])
        assert row["low"] < row["high"] and row["low"] <= row["value"] <= row["high"]
    for task in ("regression", "classification"):
        assert sum(row["best_share"] for row in rows if row["task"] == task) == pytest.approx(1)
    again = confidence.model_confidence(data.test.repartition(3), found, resamples=200)
    for a, b in zip(rows, again):
        assert list(a.values())[3:] == pytest.approx(list(b.values())[3:])
    nothing = confidence.model_confidence(data.test.limit(0), found, resamples=20)
    assert len(nothing) == 6 and mdl.metrics_frame(spark, nothing, mdl.CONFIDENCE_ROW).where("value is null").count() == 6


def test_rows_are_taken_once_on_average_and_independently():
    rows = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 4000)
    taken = confidence.row_weights(rows, 300, 42)[:, 1:]
    assert taken.mean() == pytest.approx(1, abs=0.01) and taken.var() == pytest.approx(1, abs=0.02)
    assert np.abs(np.corrcoef(taken.T)[np.triu_indices(300, 1)]).max() < 0.1
    assert np.array_equal(taken[7], confidence.row_weights(rows[7:8], 300, 42)[0, 1:])
