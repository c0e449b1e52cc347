"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a few transformed statistics. Each quality class has a Gaussian over them, whose
covariance is shrunk towards a diagonal one. The score of a text is the posterior probability of the good
class, from the difference of the two log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL, UPPER, LOWER, DIGIT, MARK, LINE = range(1, 7)
STATISTICS = 10


def _byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for kind, characters in ((SYMBOL, "#*$%&|<>{}[]~^=_\\@+/"), (UPPER, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                             (LOWER, "abcdefghijklmnopqrstuvwxyz"), (DIGIT, "0123456789"), (MARK, ".,;:!?"), (LINE, "\n")):
        classes[list(characters.encode())] = kind
    return classes


CLASSES = _byte_classes()


#: Shares of bytes in ordinary prose, and how many bytes or words of it are added to every text. Short texts
#: say little by themselves, so their statistics stay near the usual ones.
USUAL_SHARES = {SYMBOL: 0.001, UPPER: 0.03, DIGIT: 0.002, MARK: 0.03}
USUAL_EXCLAMATIONS = 0.0005
ADDED_BYTES, ADDED_WORDS = 200, 30


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text: logarithms of its length and of the shares of symbols,
    capitals, digits, punctuation and exclamation marks, word length, and how often words and word pairs
    repeat. A null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    counts = np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=LINE + 1)
    size, n = len(data) + ADDED_BYTES, len(words) + ADDED_WORDS
    share = lambda count, usual: np.log((count + ADDED_BYTES * usual) / size)
    return np.array([
        np.log(n), *(share(counts[kind], usual) for kind, usual in USUAL_SHARES.items()),
        share(data.count(b"!"), USUAL_EXCLAMATIONS), np.log((len(data) + 6 * ADDED_WORDS) / n),
        np.log((counts[LINE] + 1) / n), np.log((len(set(words)) + ADDED_WORDS) / n) / np.log(n),
        np.log((len(set(zip(words, words[1:]))) + ADDED_WORDS) / n),
    ])


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log-weights of the bad (0) and the good (1) class."""

    means: np.ndarray
    whiteners: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class for rows of statistics."""
        distances = [(((rows - m) @ w.T) ** 2).sum(axis=1) for m, w in zip(self.means, self.whiteners)]
        margin = self.weights[1] - self.weights[0] - (distances[1] - distances[0]) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def text_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)

    return measure(text)


def fit_discriminant(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all ``docs`` (``doc_id``, ``text``) with a row in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Texts are measured before they meet their labels, so only statistics are shuffled, and only sums of
    statistics and of their products leave the executors. ``shrinkage`` is the weight of the diagonal in a
    class covariance. A class without rows takes the mean and spread of the other one; without any labelled
    row every score is one half.
    """
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("x"))
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    return _fit(measured.join(known, "doc_id").select("quality", "x"), shrinkage)


def _fit(rows: DataFrame, shrinkage: float) -> Discriminant:
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i, STATISTICS)]
    sums = rows.groupBy("quality").agg(
        F.count("*"), *(F.sum(F.col("x")[i]) for i in range(STATISTICS)),
        *(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).collect()
    found = {}
    for row in sums:
        n, values = row[1], np.array(row[2:], float)
        mean = values[:STATISTICS] / n
        spread = np.zeros((STATISTICS, STATISTICS))
        for (i, j), total in zip(pairs, values[STATISTICS:]):
            spread[i, j] = spread[j, i] = total / n - mean[i] * mean[j]
        diagonal = np.diag(np.maximum(np.diag(spread), 1e-3))
        found[row[0]] = n, mean, (1 - shrinkage) * spread + shrinkage * diagonal
    if not found:
        found = {k: (1, np.zeros(STATISTICS), np.eye(STATISTICS)) for k in (0, 1)}
    total = sum(n for n, _, _ in found.values())
    classes = [found.get(k, (0, *found.get(1 - k, (0, 0, 0))[1:])) for k in (0, 1)]
    factors = [np.linalg.cholesky(spread + 1e-6 * np.eye(STATISTICS)) for _, _, spread in classes]
    weights = [np.log((n + 1) / (total + 2)) - np.log(np.diag(f)).sum() for (n, _, _), f in zip(classes, factors)]
    return Discriminant(np.array([mean for _, mean, _ in classes]), np.array([np.linalg.inv(f) for f in factors]),
                        np.array(weights))


def quality_score(text: Column, model: Discriminant) -> Column:
    """Score from 0 to 1 for a text column; null and empty texts get that of an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(text) for text in texts]).reshape(-1, STATISTICS)
        return pd.Series(model.score(rows))

    return score(text)
