"""Income and tip figures of taxi trips, kept up to date per pickup date and merged for any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.enrich import with_quadrants

#: Size parameter of the quantile sketches: ranks are off by about 0.3% of the values.
SKETCH_SIZE = 800


def daily_figures(history: DataFrame) -> DataFrame:
    """Partial figures per ``pickup_date`` and ``dropoff_quadrant`` that add up over any dates."""
    tips = F.count("tip_amount")
    return with_quadrants(history).groupBy("pickup_date", "dropoff_quadrant").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("income"),
        F.kll_sketch_agg_double("total_amount", SKETCH_SIZE).alias("incomes"), F.count("total_amount").alias("amounts"),
        tips.alias("tips"), F.avg("tip_amount").alias("mean_tip"), (F.var_pop("tip_amount") * tips).alias("tip_squares"))


def update_figures(history: DataFrame, dates: list[dt.date], figures: str) -> None:
    """Work out the figures of ``dates`` anew and replace them in the table at ``figures``.

    Only the partitions of these dates are read from ``history`` and written, so a day costs the same however long
    the history is, and a repeated or late load leaves right figures.
    """
    changed = daily_figures(history.where(F.col("pickup_date").isin(dates))).hint("rebalance", "pickup_date")
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(figures)


def merge_figures(figures: DataFrame, *period: Column) -> DataFrame:
    """Report per ``period`` (columns over ``pickup_date``) and drop-off quadrant from stored daily figures alone.

    ``income_median`` approximates the median amount by one that occurs; ``tip_variance`` is the sample variance. NULL
    amounts are ignored, and a measure over no values is NULL.
    """
    names = [figures.select(column).columns[0] for column in period]
    keyed = figures.select("*", *period)
    # Squares around the day's own mean, moved to the mean of the period: no large sums cancel out.
    means = keyed.groupBy(*names, "dropoff_quadrant").agg(
        F.sum("trips").alias("trip_count"), F.sum("income").alias("total_income"), F.sum("amounts").alias("n_amounts"),
        F.kll_merge_agg_double("incomes", SKETCH_SIZE).alias("merged"), F.sum("tips").alias("n_tips"),
        F.try_divide(F.sum(F.col("tips") * F.col("mean_tip")), F.sum("tips")).alias("avg_tip"),
        F.collect_list(F.struct("tips", "mean_tip", "tip_squares")).alias("days"))
    squares = F.aggregate("days", F.lit(0.0), lambda total, day: total + F.when(
        day["tips"] > 0, day["tip_squares"] + day["tips"] * F.pow(day["mean_tip"] - F.col("avg_tip"), 2)).otherwise(0.0))
    median = F.when(F.col("n_amounts") > 0, F.kll_sketch_get_quantile_double("merged", F.lit(0.5)))
    return means.select(*names, "dropoff_quadrant", "trip_count", "total_income", median.alias("income_median"), "avg_tip",
                        F.when(F.col("n_tips") > 1, squares / (F.col("n_tips") - 1)).alias("tip_variance"))
