"""A lasting archive of article views: every view once, by date, with unusable messages set aside.

Deliveries of one view have equal key and value bytes, hence the same event date. A micro-batch is
therefore compared with the archive's partitions of its own dates only, and no deduplication state
has to be kept for late deliveries, however late they are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.schemas import EVENT_SCHEMA
from meterline.streaming.archive_files import last_finished_batch, stored_views
from meterline.streaming.decode import decode_with_outcome
from meterline.streaming.runner import BATCH_COLUMN, StreamRun


def _identified(messages: DataFrame) -> DataFrame:
    """Messages with ``view_id``, a digest of key and value in which NULL keys are equal."""
    digest = F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.coalesce(F.sha2("value", 256), F.lit("")))
    return messages.withColumn("view_id", F.sha2(digest, 256))


def _usable(decoded: DataFrame) -> DataFrame:
    views = decoded.where(F.col("outcome") == "ok").dropDuplicates(["view_id"])
    return views.select(*EVENT_SCHEMA.names, "event_time", "view_id", F.to_date("event_time").alias("event_date"))


def distinct_views(messages: DataFrame) -> DataFrame:
    """Each view of a batch of messages once: the seven text fields, ``event_time`` and ``event_date``."""
    # As bytes, the digest takes half the room in the shuffle and its sort.
    identified = _identified(messages).withColumn("view_id", F.unhex("view_id"))
    return _usable(decode_with_outcome(identified, "value", "view_id")).drop("view_id")


def archived_views(spark, run: StreamRun) -> DataFrame:
    """The views that finished micro-batches have archived so far."""
    views = stored_views(spark, run, last_finished_batch(spark, run))
    return views.select(*EVENT_SCHEMA.names, "event_time", "event_date")


def archive_views(messages: DataFrame, run: StreamRun, quarantine: str) -> DataFrame:
    """Consume a stream of messages into the archive at ``run.table`` and return the archive.

    Views are partitioned by micro-batch and ``event_date``. Messages without a usable event go to the
    table ``quarantine`` with their place in the topic, value and outcome. Each micro-batch owns its
    folders, so one that is retried after a failure replaces its own rows and adds none twice.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        place = ("topic", "partition", "offset", "value")
        usable = F.col("outcome") == "ok"
        decoded = decode_with_outcome(_identified(batch), "value", *place, "view_id")
        decoded = decoded.withColumn("value", F.when(~usable, F.col("value")))
        # Held as one struct, which costs far less than a compressed column per field.
        held = decoded.select(F.struct("*").alias("message")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Filled by a job of its own: the stages below run side by side and would each decode the messages.
            held.count()
            decoded = held.select("message.*")
            dates = decoded.where(usable).select(F.to_date("event_time").alias("event_date")).distinct()
            known = stored_views(batch.sparkSession, run, batch_id - 1).join(F.broadcast(dates), "event_date", "left_semi")
            fresh = _usable(decoded).join(known.select("view_id"), "view_id", "left_anti")
            fresh.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{run.table}/{BATCH_COLUMN}={batch_id}")
            unusable = decoded.where(~usable).select(*place, "outcome")
            unusable.write.mode("overwrite").parquet(f"{quarantine}/{BATCH_COLUMN}={batch_id}")
        finally:
            held.unpersist()

    stream = messages.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    return archived_views(spark, run)
