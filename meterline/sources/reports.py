"""Stored reports: one CSV file with a header per report folder.

Reports are small aggregates (tens of rows), so funnelling them into one writer task is cheap;
never use ``write_report`` for row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_report(report: DataFrame, path: str, replace: bool = False) -> str:
    """Write one CSV file holding the report's rows, in order, with a header, into folder ``path``.

    With ``replace=True`` an existing folder is replaced; otherwise an existing folder is an error.
    ``coalesce(1)`` after the sort concatenates the sorted partitions in order, so the file keeps
    the report's row order without a second shuffle.
    """
    mode = "overwrite" if replace else "errorifexists"
    report.coalesce(1).write.mode(mode).option("header", "true").csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Load a stored report folder back as a table, in stored order.

    Raises ``ValueError`` unless the folder holds exactly one CSV file. Without a schema the column
    types are inferred from the file.
    """
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    csv_files = [f for f in df.inputFiles() if f.rstrip("/").lower().endswith(".csv")]
    if len(csv_files) != 1:
        raise ValueError(f"expected exactly one CSV file in {path}, found {len(csv_files)}")
    return reader.csv(csv_files[0])
