"""Value buckets: a split of distinct values into ranges that depends on nothing but the value.

The edges come from one sketch of the values and then stand in the plan as constants. They decide how
evenly the work is spread, never a result, so a plan may compute buckets as often as it likes.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_COL = "_bucket"

# Size of the sketches that place the edges, and how many reducers merge the per-task sketches before
# the last merge.
EDGE_SKETCH_K = 4096
EDGE_MERGE_SPREAD = 256


def value_edges(data: DataFrame, value: str, buckets: int) -> list[float]:
    """At most ``buckets - 1`` edges that put about equally many rows between them.

    Each task builds one KLL sketch; a first merge runs on up to EDGE_MERGE_SPREAD reducers and only
    their results meet in the last merge, so no task receives one sketch per map task.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    if not fractions:
        return []
    per_task = data.select(F.col(value).cast("double").alias("_v"),
                           (F.spark_partition_id() % EDGE_MERGE_SPREAD).alias("_spread"))
    partial = per_task.groupBy("_spread").agg(F.kll_sketch_agg_double("_v", EDGE_SKETCH_K).alias("_sketch"))
    merged = partial.agg(F.kll_merge_agg_double("_sketch").alias("_sketch"))
    row = merged.select(
        F.when(F.kll_sketch_get_n_double("_sketch") > 0,
               F.kll_sketch_get_quantile_double("_sketch", F.array(*[F.lit(f) for f in fractions]))).alias("e")
    ).first()
    values = row["e"] if row is not None and row["e"] is not None else []
    return sorted({float(e) for e in values if e is not None and abs(e) < float("inf")})


def with_bucket(data: DataFrame, value: str, edges: list[float]) -> DataFrame:
    """Add the bucket number of ``value``, rising with it; NaN and NULL share the highest one."""
    splits = [float("-inf"), *(edges or [0.0]), float("inf")]
    cast = data.withColumn("_as_double", F.col(value).cast("double"))
    return Bucketizer(splits=splits, inputCol="_as_double", outputCol=BUCKET_COL,
                      handleInvalid="keep").transform(cast).drop("_as_double")
