"""Ranges around predicted trip durations that hold the true minutes in a stated share of new trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.ml.features import DURATION_LABEL

SHORTEST, LONGEST = 0.0, 180.0


def relative_error(scored: DataFrame, share: float = 0.9) -> float | None:
    """The error, as a part of the predicted minutes, that ``share`` of new trips stay within.

    ``scored`` holds trips that the model was not fitted on, with ``prediction``. If new trips come from the same
    source, each is as likely as any of these to have the largest error, which gives the share whatever the model
    is worth. None if there are too few trips to say.
    """
    errors = scored.select((F.abs(F.col(DURATION_LABEL) - F.col("prediction")) / F.col("prediction")).alias("error"))
    n = errors.count()
    rank = share * (n + 1) / n if n else 1.0
    return errors.agg(F.percentile_approx("error", min(rank, 1.0), 100_000)).first()[0] if rank <= 1 else None


def with_ranges(predicted: DataFrame, error: float | None) -> DataFrame:
    """Add ``lower_minutes`` and ``upper_minutes`` around ``predicted_minutes``; without an error all durations are possible."""
    minutes = F.col("predicted_minutes")
    if error is None:
        return predicted.withColumns({"lower_minutes": F.lit(SHORTEST), "upper_minutes": F.lit(LONGEST)})
    return predicted.withColumns({"lower_minutes": F.greatest(minutes * (1 - error), F.lit(SHORTEST)),
                                  "upper_minutes": F.least(minutes * (1 + error), F.lit(LONGEST))})
