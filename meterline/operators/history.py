"""One typed trip history from several loads, partitioned by pickup date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from meterline.operators.cleaning import parse_trip_times
from meterline.schemas import TRIP_SCHEMA

HISTORY_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField("pickup_date", DateType())])
UNDATED_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField("source", StringType())])


def typed_raw_trips(raw: DataFrame) -> DataFrame:
    """Raw trips with both meter times parsed; text in any other form gives NULL."""
    parsed = {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"}
    return parse_trip_times(raw).select(*(F.col(parsed.get(c, c)).alias(c) for c in TRIP_SCHEMA.names))


def add_to_history(sources: dict[str, DataFrame], history: str, undated: str) -> DataFrame:
    """Add typed trips to the table ``history`` and return it, every record once.

    Records equal in all columns are one. Those without a pickup time go to the table ``undated`` with
    the name of their source. Only the stored dates that also occur in the load are compared with it,
    and a repeated load adds no rows to either table.
    """
    spark = next(iter(sources.values())).sparkSession
    named = [trips.select(*TRIP_SCHEMA.names, F.lit(name).alias("source")) for name, trips in sources.items()]
    every = named[0]
    for more in named[1:]:
        every = every.unionByName(more)
    dated = every.where("tpep_pickup_datetime is not null").drop("source")
    dated = dated.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("append").partitionBy("pickup_date").parquet(history)
    spark.createDataFrame([], UNDATED_SCHEMA).write.mode("append").parquet(undated)
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(history)
    same_dates = stored.join(dated.select("pickup_date").distinct(), "pickup_date", "left_semi").select(dated.columns)
    # Rows travel to the writers of their date: few files a date, and more only for dates with very many trips.
    dated.subtract(same_dates).hint("rebalance", "pickup_date").write.mode("append").partitionBy("pickup_date").parquet(history)
    rest = every.where("tpep_pickup_datetime is null")
    rest.subtract(spark.read.schema(UNDATED_SCHEMA).parquet(undated)).write.mode("append").parquet(undated)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history)
