"""Fixed schemas of the inputs and stored outputs.

Trip files are bound by position, so the column order below is part of the contract with the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 19 columns of a yellow-taxi trip record, in file order.
TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RatecodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

_INT_COLUMNS = {"VendorID", "passenger_count", "RatecodeID", "payment_type"}
_TIME_COLUMNS = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}


def _trip_schema(time_type) -> StructType:
    fields = []
    for name in TRIP_COLUMNS:
        if name in _INT_COLUMNS:
            dtype = IntegerType()
        elif name in _TIME_COLUMNS:
            dtype = time_type
        elif name == "store_and_fwd_flag":
            dtype = StringType()
        else:
            dtype = DoubleType()
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


#: Typed trips: both meter times as timestamps.
TRIP_SCHEMA = _trip_schema(TimestampType())

#: Raw trips, the modelling input: both meter times kept as text.
RAW_TRIP_SCHEMA = _trip_schema(StringType())

# The seven text fields of one article-view JSON message.
EVENT_FIELDS = (
    "user_id",
    "article_id",
    "timestamp",
    "category",
    "location",
    "device_type",
    "session_id",
)

EVENT_SCHEMA = StructType([StructField(name, StringType(), True) for name in EVENT_FIELDS])

#: Columns a message-broker source delivers for each message.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

ROUTE_REPORT_SCHEMA = StructType(
    [
        StructField("pickup_quadrant", StringType(), True),
        StructField("dropoff_quadrant", StringType(), True),
        StructField("count", LongType(), True),
    ]
)

WEEKDAY_INCOME_SCHEMA = StructType(
    [
        StructField("day_of_week", StringType(), True),
        StructField("trip_count", LongType(), True),
        StructField("avg_income", DoubleType(), True),
        StructField("income_q1", DoubleType(), True),
        StructField("income_median", DoubleType(), True),
        StructField("income_q3", DoubleType(), True),
    ]
)

DESTINATION_INCOME_SCHEMA = StructType(
    [
        StructField("dropoff_quadrant", StringType(), True),
        StructField("total_income", DoubleType(), True),
    ]
)

HOURLY_PICKUPS_SCHEMA = StructType(
    [
        StructField("pickup_hour", IntegerType(), True),
        StructField("pickup_count", LongType(), True),
        StructField("distance_p90", DoubleType(), True),
        StructField("price_stddev", DoubleType(), True),
    ]
)

TIP_DISTRIBUTION_SCHEMA = StructType(
    [
        StructField("dropoff_quadrant", StringType(), True),
        StructField("avg_tip", DoubleType(), True),
        StructField("tip_percentage", DoubleType(), True),
        StructField("total_tips", DoubleType(), True),
        StructField("trip_count", LongType(), True),
        StructField("tip_skewness", DoubleType(), True),
        StructField("tip_variance", DoubleType(), True),
    ]
)
