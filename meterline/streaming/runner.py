"""Running a monitor as a stream into a table in the shared work folder.

Results go through ``foreachBatch`` into Parquet under the session's shared folder, never to the
driver: complete mode rewrites the whole result each micro-batch, update mode stores each batch's
changed rows in its own ``batch_id=N`` folder. Both writes are idempotent, so a micro-batch that
is retried after an executor or driver failure leaves the same table behind. Offsets and operator
state live in the checkpoint folder, so a restarted query resumes where it stopped.

Stateful monitors fix their number of state partitions (``spark.sql.shuffle.partitions``) when a
checkpoint is first created; size it for the peak key count before the first start. For millions
of keys, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.session import new_work_path

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamRun:
    """Where one monitor keeps its result table and its checkpoint."""

    table: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = new_work_path(spark, name)
        return cls(table=f"{base}/result", checkpoint=f"{base}/checkpoint")


def _complete_writer(table: str, written: list):
    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(batch_id)
        # A sorted result is written through a range exchange whose sampling pass would otherwise
        # recompute the micro-batch (parse, state update) a second time.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.write.mode("overwrite").parquet(table)
        finally:
            batch.unpersist()

    return write


def _update_writer(table: str, written: list):
    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(batch_id)
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    return write


def _write_empty(result: DataFrame, mode: str, run: StreamRun) -> None:
    """Create the result table with no rows, so readers find the schema before any batch ran."""
    empty = result.sparkSession.createDataFrame([], result.schema)
    target = run.table if mode == "complete" else f"{run.table}/{BATCH_COLUMN}=-1"
    empty.write.mode("ignore").parquet(target)


def start_monitor(result: DataFrame, mode: str, run: StreamRun, trigger: str = "availableNow",
                  processing_time: str | None = None, query_name: str | None = None,
                  written: list | None = None) -> StreamingQuery:
    """Start a streaming monitor writing into ``run.table``.

    ``trigger="availableNow"`` consumes what is available and stops (batch-like replays and
    catch-up runs); ``trigger="processingTime"`` runs continuously every ``processing_time``, and
    its table exists (empty) from the start. ``written`` collects the ids of the batches written.
    """
    if mode not in ("complete", "update"):
        raise ValueError(f"unsupported output mode {mode!r}")
    written = [] if written is None else written
    writer = _complete_writer(run.table, written) if mode == "complete" else _update_writer(run.table, written)
    if trigger == "processingTime":
        _write_empty(result, mode, run)
    stream = result.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", run.checkpoint)
    if query_name:
        stream = stream.queryName(query_name)
    if trigger == "availableNow":
        stream = stream.trigger(availableNow=True)
    elif trigger == "processingTime":
        stream = stream.trigger(processingTime=processing_time or "0 seconds")
    else:
        raise ValueError(f"unsupported trigger {trigger!r}")
    return stream.start()


def write_stream(result: DataFrame, mode: str, sink: str = "console", checkpoint: str | None = None,
                 processing_time: str | None = None, query_name: str | None = None, **options: str) -> StreamingQuery:
    """Start a monitor on any built-in sink (console, memory, kafka, files) with the default trigger
    or a processing-time trigger; pass ``checkpoint`` so a restart resumes offsets and state."""
    stream = result.writeStream.outputMode(mode).format(sink)
    if query_name:
        stream = stream.queryName(query_name)
    if checkpoint:
        stream = stream.option("checkpointLocation", checkpoint)
    for key, value in options.items():
        stream = stream.option(key, value)
    if processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return stream.start()


def run_until_caught_up(result: DataFrame, mode: str, run: StreamRun, query_name: str | None = None) -> StreamRun:
    """Run a monitor with an available-now trigger and wait until it has consumed its input."""
    written: list = []
    query = start_monitor(result, mode, run, "availableNow", query_name=query_name, written=written)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    if not written:
        _write_empty(result, mode, run)
    return run


def complete_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The last complete result written by a complete-mode monitor."""
    return spark.read.parquet(run.table)


def final_updates(spark: SparkSession, run: StreamRun, keys: list[str], measure: str = "count") -> DataFrame:
    """The final row per key of an update-mode monitor: counts only grow, so the largest wins."""
    rows = spark.read.parquet(run.table).drop(BATCH_COLUMN)
    return rows.groupBy(*keys).agg(F.max(measure).alias(measure))
