"""How far model scores could differ by chance: a one-pass bootstrap over held-out rows.

Every row takes part in every resample a random number of times, drawn from a hash of the row, its number among
equal rows and the resample. No resample is ever built: each task adds up what the scores need, for all resamples
and models at once, and only these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.ml.features import DURATION_LABEL, FEATURES_COL, LONG_TRIP_LABEL
from meterline.ml.split import COPY_COL, number_copies

#: Chances that a row is taken at most 0, 1, 2 … times, once on average.
TIMES = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))
ROWS = 512


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def row_weights(rows: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each resample takes each row (a 64-bit hash); column 0 is the plain data, every row once."""
    draws = _mixed(np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    uniform = _mixed(rows.view(np.uint64)[:, None] ^ draws) / 2.0 ** 64
    return np.hstack([np.ones((len(rows), 1)), np.searchsorted(TIMES, uniform, side="right")])


def _sums(batches: Iterator[pa.RecordBatch], resamples: int, seed: int, regressions: int) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        rows, minutes, flags, *predictions = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        measures = [np.ones(len(rows)), flags]
        measures += [(predicted - minutes) ** 2 for predicted in predictions[:regressions]]
        for predicted in predictions[regressions:]:
            measures += [predicted, predicted * flags]
        values = np.column_stack(measures)
        for start in range(0, len(rows), ROWS):
            part = row_weights(rows[start:start + ROWS], resamples, seed).T @ values[start:start + ROWS]
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_pydict({"resample": np.arange(resamples + 1), **{f"s{i}": s for i, s in enumerate(total.T)}})


def weighted_f1(n: np.ndarray, positive: np.ndarray, flagged: np.ndarray, right: np.ndarray) -> np.ndarray:
    """F1 of both classes weighted by their size, from the numbers of rows, positives, flagged rows and flagged positives."""
    one = 2 * right / np.maximum(positive + flagged, 1)
    zero = 2 * (n - positive - flagged + right) / np.maximum(2 * n - positive - flagged, 1)
    return (positive * one + (n - positive) * zero) / np.maximum(n, 1)


def model_confidence(test: DataFrame, models: dict[str, tuple[str, object]], resamples: int = 1000, seed: int = 42) -> list[dict]:
    """Score fitted ``models`` (name to task and model) on resamples of the featured ``test`` rows.

    One row per model: its ``metric`` (``rmse`` or ``weighted_f1``) over the test rows as ``value``, the 2.5th and 97.5th
    percentiles over the resamples as ``low`` and ``high``, and ``best_share``, the share of resamples in which it is
    the best of its task, ties going to the first name. Without test rows the measures are None.
    """
    names = sorted(models, key=lambda name: (models[name][0] != "regression", name))
    regressions = sum(task == "regression" for task, _ in models.values())
    row = F.xxhash64(FEATURES_COL, DURATION_LABEL).alias("row")
    scored = test.select(FEATURES_COL, row, DURATION_LABEL, LONG_TRIP_LABEL)
    for i, name in enumerate(names):
        scored = models[name][1].transform(scored).withColumnRenamed("prediction", f"p{i}").drop("rawPrediction", "probability")
    numbered = number_copies(scored.drop(FEATURES_COL))
    columns = [F.xxhash64("row", COPY_COL).alias("row"), DURATION_LABEL, LONG_TRIP_LABEL, *(f"p{i}" for i in range(len(names)))]
    measures = [f"s{i}" for i in range(2 + regressions + 2 * (len(names) - regressions))]
    sums = numbered.select(*columns).mapInArrow(partial(_sums, resamples=resamples, seed=seed, regressions=regressions),
                                                "resample long, " + ", ".join(f"{m} double" for m in measures))
    found = np.array(sums.groupBy("resample").agg(*(F.sum(m) for m in measures)).orderBy("resample").collect(), float)
    if not len(found):
        found = np.full((1, len(measures) + 1), np.nan)
    n, positive, *rest = found.T[1:]
    errors = [np.sqrt(squares / np.maximum(n, 1)) for squares in rest[:regressions]]
    flags = rest[regressions:]
    scores = errors + [weighted_f1(n, positive, *pair) for pair in zip(flags[::2], flags[1::2])]
    rows = []
    for task, group, sign in (("regression", range(regressions), 1), ("classification", range(regressions, len(names)), -1)):
        best = np.argmin([sign * scores[i][1:] for i in group], axis=0) if len(found) > 1 else None
        for place, i in enumerate(group):
            result = {"model": names[i], "task": task, "metric": "rmse" if task == "regression" else "weighted_f1"}
            if best is not None:
                low, high = np.percentile(scores[i][1:], [2.5, 97.5])
                result |= {"value": float(scores[i][0]), "low": float(low), "high": float(high), "best_share": float((best == place).mean())}
            rows.append(result)
    return rows
