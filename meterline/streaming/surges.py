"""Alerts on articles that are suddenly read far more than in their own past day.

Views are counted per article and ten-minute slot before they reach the article's state, so a breaking story costs
its state a few rows per task. The state holds one number per slot of the last day and expires after a day
without views.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from meterline.streaming.decode import decode_events_with
from meterline.streaming.runner import BATCH_COLUMN, StreamRun, run_until_caught_up

SLOT = 600
DAY = 86_400
#: How far out of order messages may be received, and for how long past a day slots are kept for that reason.
DISORDER, MARGIN = "1 hour", 2 * 3600
STATE = "slots array<long>, views array<long>, latest long"
OUTPUT = "slot long, article_id string, count long, usual_count double, surging boolean"


def slot_counts(messages: DataFrame) -> DataFrame:
    """Views per article in its ``slots`` (their first seconds) of a stream of messages, in one row or more.

    A view whose message was received more than one slot length after its slot's end is left out. ``received`` is
    the latest time of receipt among a row's views.
    """
    events = decode_events_with(messages.withColumnRenamed("timestamp", "received"), "value", "received")
    second = F.floor(F.unix_micros("event_time") / 1_000_000)
    slots = events.where("event_time is not null and article_id is not null").select(
        "article_id", (second - F.pmod(second, F.lit(SLOT))).alias("slot"), F.unix_micros("received").alias("received"))
    on_time = slots.where(F.col("received") <= (F.col("slot") + 2 * SLOT) * 1_000_000)
    counted = on_time.mapInArrow(_count_slots, "article_id string, slots array<long>, received long, views array<long>")
    return counted.withColumn("received", F.timestamp_micros("received"))


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["article_id", "slot"]).aggregate([("received", "max"), ([], "count_all")])
        counts = counts.rename_columns(["article_id", "slot", "received", "views"])
        # One row per article, as the state reads rows far more slowly than the numbers in them.
        listed = counts.group_by("article_id", use_threads=False).aggregate([("slot", "list"), ("received", "max"), ("views", "list")])
        yield from listed.rename_columns(["article_id", "slots", "received", "views"]).to_batches()


def _expiry(slots: list[int], latest: int) -> int:
    """When an article's state expires, in milliseconds. Follows from the state, so its timer need not be looked up."""
    return (max(latest, *slots) + DAY + MARGIN) * 1000


class SurgeProcessor(StatefulProcessor):
    """Keeps an article's views per slot and judges every slot that new views can have changed."""

    def __init__(self, least_views: int, times: float):
        self.least_views, self.times = least_views, times

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("views", STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.state.exists()
        slots, views, latest = self.state.get() if known else ([], [], 0)
        timer = _expiry(slots, latest) if known else None
        counts, changed, last = dict(zip(slots, views)), set(), None
        for _, new_slots, received, new_views in rows:
            for slot, n in zip(new_slots, new_views):
                counts[slot] = counts.get(slot, 0) + n
            changed.update(new_slots)
            last = received if last is None else max(last, received)
        latest = max(latest, int(last.timestamp()))
        yield from self._judge(key[0], counts, min(changed))
        # Views still to come belong to slots that end no earlier than one slot length before their receipt.
        kept = sorted(slot for slot in counts if slot >= latest - DAY - MARGIN)
        self.state.update((kept, [counts[slot] for slot in kept], latest))
        if timer != _expiry(kept, latest):
            if known:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(_expiry(kept, latest))

    def _judge(self, article: str, counts: dict[int, int], first: int) -> Iterable[Row]:
        slots = sorted(counts)
        oldest = past = 0
        for at, slot in enumerate(slots):
            while slots[oldest] < slot - DAY:
                past -= counts[slots[oldest]]
                oldest += 1
            if slot >= first and counts[slot] >= self.least_views:
                usual = past / (DAY // SLOT)
                yield Row(slot=slot, article_id=article, count=counts[slot], usual_count=usual,
                          surging=counts[slot] > self.times * usual)
            past += counts[slot]

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.state.clear()
        return iter(())

    def close(self) -> None:
        pass


def article_surges(messages: DataFrame, run: StreamRun, least_views: int = 20, times: float = 5.0) -> DataFrame:
    """Run the surge monitor over a stream of messages until caught up.

    Returns ``window``, ``article_id``, ``count`` and ``usual_count`` for every ten-minute window in which an article
    had at least ``least_views`` views and more than ``times`` its mean over the day before. Views that arrive
    later can raise the mean of later windows, so each micro-batch stores its verdict on every window concerned and
    the last one counts. Messages may be out of order by up to an hour. The session must keep streaming state in
    RocksDB (:func:`meterline.session.rocksdb_state`).
    """
    counted = slot_counts(messages).withWatermark("received", DISORDER)
    judged = counted.groupBy("article_id").transformWithState(
        SurgeProcessor(least_views, times), OUTPUT, "update", "eventTime")
    run_until_caught_up(judged, "update", run)
    verdicts = messages.sparkSession.read.parquet(run.table).groupBy("slot", "article_id").agg(
        F.max_by(F.struct("count", "usual_count", "surging"), BATCH_COLUMN).alias("last"))
    start, end = (F.timestamp_seconds(F.col("slot") + n) for n in (0, SLOT))
    return verdicts.where("last.surging").select(
        F.struct(start.alias("start"), end.alias("end")).alias("window"), "article_id", "last.count", "last.usual_count")
