"""Trip readers.

Trip files are CSV with a header whose names vary between files and are ignored: fields bind by
position to the fixed 19-column schema. A field that is empty or not a valid value of its type
becomes NULL while the row stays; missing trailing fields are NULL and extra fields are ignored.
The same rules apply to files on storage and to CSV lines already held in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterline.functions.calendar import TRIP_TIME_PATTERN
from meterline.schemas import RAW_TRIP_SCHEMA, TRIP_SCHEMA

# Text of a decimal number, with an optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Reader options shared by files and lines: keep malformed rows, parse times with one exact
# pattern and never fall back to a lenient parser, and never trim values.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "timestampFormat": TRIP_TIME_PATTERN,
    "enableDateTimeParsingFallback": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def read_trips(spark: SparkSession, path: str | list[str], schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Scan trip CSV files (local, HDFS or object-store paths) into typed trips.

    The header line of each file is skipped; the declared schema is used instead of inference.
    """
    read = spark.read.options(**CSV_OPTIONS).option("header", "true").schema(_numbers_as_text(schema)).csv(path)
    return read.select(*[_typed(F.col(field.name), field) for field in schema])


def read_raw_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The same scan with both meter times kept as the text written in the file."""
    return read_trips(spark, path, RAW_TRIP_SCHEMA)


def parse_trip_line(line: Column | str, schema: StructType = TRIP_SCHEMA) -> Column:
    """A struct of the trip fields parsed from one CSV line by position."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _numbers_as_text(schema).simpleString(), CSV_OPTIONS)


def _numbers_as_text(schema: StructType) -> StructType:
    """The schema to parse with: the parser's own reading of decimals also takes padding, type suffixes
    and hexadecimal text."""
    return StructType([StructField(f.name, StringType() if f.dataType == DoubleType() else f.dataType) for f in schema])


def _typed(value: Column, field: StructField) -> Column:
    """``value`` as parsed by :func:`_numbers_as_text`, in the type of ``field``."""
    if field.dataType == DoubleType():
        value = F.when(value.rlike(DECIMAL), value.try_cast("double"))
    return value.alias(field.name)


def trips_from_lines(lines: DataFrame, schema: StructType = TRIP_SCHEMA, line_col: str = "line",
                     line_number_col: str = "line_number") -> DataFrame:
    """Typed trips from a table of CSV lines, one row per non-header line (repeated lines kept).

    Line 1 of every file is its header. Parsing is a per-row JVM expression, so the work spreads
    over however many partitions hold the lines, with no shuffle.
    """
    parsed = lines.where(F.col(line_number_col) > 1).select(parse_trip_line(line_col, schema).alias("_trip"))
    return parsed.select(*[_typed(F.col("_trip")[field.name], field) for field in schema])


def raw_trips_from_lines(lines: DataFrame, **kwargs) -> DataFrame:
    """Raw trips (meter times as text, exactly as written) from a table of CSV lines."""
    return trips_from_lines(lines, RAW_TRIP_SCHEMA, **kwargs)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows, in no defined order, to check a load by eye."""
    return df.limit(n)
