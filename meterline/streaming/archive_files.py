"""The files behind the view archive: what it holds at present, and merging many small files into few.

Every micro-batch leaves a folder ``batch_id=N`` with a file or more per date. A merge writes the dates
that have such files once more, in few files, to a folder of its own, and enters them in a log as its
last step. Readers follow the log, so a merge that breaks off changes nothing, and one may run while
the stream goes on. Replaced files are no longer read but stay in place: delete folders ``batch_id=N``
up to the log's ``last_batch`` once no job reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampType

from meterline.schemas import EVENT_SCHEMA
from meterline.streaming.runner import BATCH_COLUMN, StreamRun

VIEW_SCHEMA = StructType([
    *EVENT_SCHEMA.fields,
    StructField("event_time", TimestampType()),
    StructField("view_id", StringType()),
    StructField("event_date", DateType()),
])
FILE_FIELDS = [StructField("file", StringType()), StructField("bytes", LongType()), StructField("loose", BooleanType())]
LOG_SCHEMA = "event_date date, folder string, last_batch int, turn int"
FILE_BYTES = 128 * 2 ** 20


def last_finished_batch(spark: SparkSession, run: StreamRun) -> int:
    """The last micro-batch that the stream's checkpoint records as finished; -1 before the first."""
    names = spark.read.text(f"{run.checkpoint}/commits").select(F.col("_metadata.file_name").try_cast("int").alias("batch"))
    return names.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def _merge_log(spark: SparkSession, run: StreamRun) -> DataFrame:
    path = f"{run.table}-merged/log"
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _read(spark: SparkSession, base: str, paths: list[str], loose: bool) -> DataFrame:
    """Rows under ``paths`` with their ``file``, its ``bytes`` and whether it is ``loose``, not merged yet."""
    if not paths:
        return spark.createDataFrame([], StructType(VIEW_SCHEMA.fields + FILE_FIELDS))
    rows = spark.read.schema(VIEW_SCHEMA).option("basePath", base).parquet(*paths)
    return rows.select(*VIEW_SCHEMA.names, F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_size").alias("bytes"), F.lit(loose).alias("loose"))


def stored_views(spark: SparkSession, run: StreamRun, last_batch: int) -> DataFrame:
    """The archive's rows up to micro-batch ``last_batch``, with the file that holds each.

    The driver handles one path per date and per micro-batch since the last merge.
    """
    newest = F.max_by("folder", F.struct("last_batch", "turn", "folder"))
    merged = _merge_log(spark, run).groupBy("event_date").agg(newest.alias("folder"), F.max("last_batch").alias("last_batch")).collect()
    first = max((m["last_batch"] for m in merged), default=-1) + 1
    dates = [f"{run.table}-merged/{m['folder']}/event_date={m['event_date']}" for m in merged]
    batches = [f"{run.table}/{BATCH_COLUMN}={n}" for n in range(first, last_batch + 1)]
    return _read(spark, f"{run.table}-merged", dates, False).union(_read(spark, run.table, batches, True))


def files_by_date(views: DataFrame) -> DataFrame:
    """Rows, files and bytes of :func:`stored_views` per ``event_date``; reads no column of the files."""
    files = views.groupBy("event_date", "file", "bytes", "loose").agg(F.count("*").alias("views"))
    return files.groupBy("event_date").agg(F.sum("views").alias("views"), F.count("*").alias("files"),
                                           F.sum("bytes").alias("bytes"), F.max("loose").alias("loose"))


def merge_files(spark: SparkSession, run: StreamRun, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the archive at ``run`` until no date has more than one file per started ``file_bytes``.

    Only dates with files of new micro-batches are written again. Returns per ``event_date`` its
    ``views``, ``files_before`` and ``files_after``. A merged date can take less room than its parts did,
    so that it should have fewer files still; it is then merged again.
    """
    last_batch = last_finished_batch(spark, run)
    before = None
    while True:
        views = stored_views(spark, run, last_batch)
        found = {r["event_date"]: r for r in files_by_date(views).collect()}
        before = before or found
        crowded = [(day, max(1, r["bytes"] // file_bytes)) for day, r in found.items()
                   if r["loose"] or r["files"] > -(-r["bytes"] // file_bytes)]
        if not crowded:
            counts = [(day, r["views"], before[day]["files"], r["files"]) for day, r in found.items()]
            return spark.createDataFrame(counts, "event_date date, views long, files_before long, files_after long")
        folder = f"merge={uuid.uuid4().hex}"
        # Broadcast, or all views would first be shuffled by date, each date to one task.
        parts = views.join(F.broadcast(spark.createDataFrame(crowded, "event_date date, parts long")), "event_date")
        parts = parts.repartition("event_date", F.pmod(F.xxhash64("view_id"), "parts")).sortWithinPartitions("event_date", "event_time")
        parts.select(VIEW_SCHEMA.names).write.partitionBy("event_date").parquet(f"{run.table}-merged/{folder}")
        log = _merge_log(spark, run)
        turn = log.agg(F.coalesce(F.max("turn"), F.lit(0))).first()[0] + 1
        entries = spark.createDataFrame([(day, folder, last_batch, turn) for day, _ in crowded], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{run.table}-merged/log")
