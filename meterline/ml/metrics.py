"""One-pass model metrics as DataFrames.

Regression and classification metrics are single aggregates over the scored rows. The ROC area is
exact by default: per-score counts are split into buckets of scores, each bucket counts its own pairs,
and one row per bucket adds the pairs between them. A binned form is also available: quantile edges
from KLL sketches merged in two levels, rows bucketed on the executors, and only the per-bin counts
(bounded by ``bins``) ordered.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.buckets import BUCKET_COL, value_edges, with_bucket
from meterline.sources.tables import stored


def regression_metrics(scored: DataFrame, label: str = "trip_duration_minutes",
                       prediction: str = "prediction") -> DataFrame:
    """One row: rows, rmse, mae and r2 = 1 - SSE / SST (SST about the label mean).

    SST is the population variance times n, merged in one pass with a numerically stable update.
    All are NULL without rows; r2 is NULL when every label is equal.
    """
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(label).alias("_var"),
    )
    sst = F.col("_var") * F.col("rows")
    return agg.select(
        "rows",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(sst > 0, sst))).alias("r2"),
    )


def classification_metrics(scored: DataFrame, label: str = "is_long_trip",
                           prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy and class-weighted precision, recall and F1.

    The scored rows are reduced to a confusion table (one row per label/prediction pair) in one
    aggregate; the weighting then runs on that table of a few rows. A class never predicted has
    precision 0; F1 is 0 when precision and recall are both 0.
    """
    confusion = scored.groupBy(F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    by_label = confusion.groupBy("_l").agg(
        F.sum("_n").alias("n_c"), F.sum(F.when(F.col("_l") == F.col("_p"), F.col("_n")).otherwise(0)).alias("tp")
    )
    by_prediction = confusion.groupBy(F.col("_p").alias("_l")).agg(F.sum("_n").alias("p_c"))
    per_class = by_label.join(by_prediction, "_l", "left")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("p_c")), F.lit(0.0))
    recall = F.col("tp") / F.col("n_c")
    per_class = per_class.select("n_c", "tp", precision.alias("prec"), recall.alias("rec"))
    f1 = F.when((F.col("prec") + F.col("rec")) > 0,
                2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec"))).otherwise(F.lit(0.0))
    totals = per_class.agg(
        F.sum("n_c").alias("rows"),
        F.sum("tp").alias("_tp"),
        F.sum(F.col("n_c") * F.col("prec")).alias("_wp"),
        F.sum(F.col("n_c") * F.col("rec")).alias("_wr"),
        F.sum(F.col("n_c") * f1).alias("_wf"),
    )
    n = F.col("rows")
    return totals.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.col("_tp") / n).alias("accuracy"),
        (F.col("_wp") / n).alias("weighted_precision"),
        (F.col("_wr") / n).alias("weighted_recall"),
        (F.col("_wf") / n).alias("weighted_f1"),
    )


def positive_score(probability: str = "probability") -> Column:
    """The model's score for class 1.0 from a probability vector."""
    return vector_to_array(F.col(probability))[1]


def _auc_row(totals: DataFrame) -> DataFrame:
    return totals.select(
        (F.coalesce(F.col("P"), F.lit(0)) + F.coalesce(F.col("N"), F.lit(0))).cast("long").alias("rows"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def exact_roc_auc(data: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact ROC area of ``_s`` for ``_y`` = 1.0: P(positive scores higher) + half P(tie).

    Rows are reduced to positive and negative counts per distinct score, which are stored. Each bucket
    of scores (:mod:`meterline.operators.buckets`) then counts the pairs that it orders itself, and one
    row per bucket is left to add the pairs between buckets. ``partitions`` is the number of buckets
    (default: the session's shuffle partitions); it changes the balance of the work, not the area.
    """
    n_parts = partitions or int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_score = stored(data.groupBy("_s").agg(
        F.count_if(F.col("_y") == 1.0).alias("pos"), F.count_if(F.col("_y") != 1.0).alias("neg")), "score-counts")
    bucketed = with_bucket(per_score, "_s", value_edges(per_score, "_s", n_parts))
    within = Window.partitionBy(BUCKET_COL).orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("neg") * (F.coalesce(F.sum("pos").over(within), F.lit(0)) + F.col("pos") / 2.0)
    per_bucket = bucketed.withColumn("_pairs", pairs).groupBy(BUCKET_COL).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("_pairs").alias("_pairs"))
    higher = Window.orderBy(F.col(BUCKET_COL).desc()).rowsBetween(Window.unboundedPreceding, -1)
    located = per_bucket.withColumn("_above", F.coalesce(F.sum("pos").over(higher), F.lit(0)))
    totals = located.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("_pairs") + F.col("neg") * F.col("_above")).alias("_u"),
    )
    return _auc_row(totals)


def roc_auc(scored: DataFrame, score: str | Column = "score", label: str = "is_long_trip", bins: int = 0) -> DataFrame:
    """One row: rows and the area under the ROC curve of ``score`` for label 1.0.

    ``bins=0`` computes the exact area (:func:`exact_roc_auc`). Otherwise scores are grouped into
    at most ``bins`` quantile bins; within a bin positives and negatives count as tied (one half),
    so the error is bounded by the mass of mixed bins. NULL when either label value is missing.
    """
    if bins == 1 or bins < 0:
        raise ValueError("bins must be 0 (exact) or at least 2")
    s = F.col(score) if isinstance(score, str) else score
    data = scored.select(s.cast("double").alias("_s"), F.col(label).cast("double").alias("_y")).where(
        F.col("_s").isNotNull() & F.col("_y").isNotNull()
    )
    if bins == 0:
        return exact_roc_auc(data)
    edges = value_edges(data, "_s", bins)
    splits = [float("-inf"), *(edges or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep").transform(data)
    per_bin = bucketed.groupBy("_b").agg(
        F.sum(F.when(F.col("_y") == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("_y") == 1.0, 0).otherwise(1)).alias("neg"),
    )
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    totals = ranked.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("_u"),
    )
    return _auc_row(totals)
