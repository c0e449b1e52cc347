"""Reading named Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline.session import new_work_path, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections are pushed into the scan.

    ``schema`` declares the columns instead of taking them from the files (a missing column reads as
    NULL, extra columns are ignored).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    What follows starts from files that every executor can read: it is computed once, and a lost
    executor costs a reread instead of the whole lineage. The files stay in the shared folder.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
