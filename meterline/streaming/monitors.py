"""Article-view monitors.

Each monitor takes decoded events (batch or streaming) and returns a DataFrame; the same
definition serves a live stream and a batch recount. Counting is a grouped aggregate with
map-side partial counts, so one story or user holding a large share of the views costs one small
buffer per task, not a hot partition.

Watermarks only matter on streams: in update mode they evict state and drop events for windows
behind them; in complete mode the aggregate keeps every window and late events still count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.streaming.decode import filter_category


def bound_lateness(events: DataFrame, delay: str) -> DataFrame:
    """Declare the event-time watermark: ``delay`` behind the latest event time seen."""
    return events.withWatermark("event_time", delay)


def _timed(events: DataFrame, delay: str | None) -> DataFrame:
    """Events with a usable event time, with a watermark when a delay is given."""
    usable = events.where(F.col("event_time").isNotNull())
    return bound_lateness(usable, delay) if delay else usable


def tumbling_counts(events: DataFrame, width: str, keys: list[str], delay: str | None = None) -> DataFrame:
    """Events per key in epoch-aligned [start, end) windows of event time; NULL keys are groups."""
    timed = _timed(events, delay)
    return timed.groupBy(F.window("event_time", width).alias("window"), *keys).agg(F.count(F.lit(1)).alias("count"))


def category_by_location(events: DataFrame, category: str = "finance", width: str = "15 minutes",
                         delay: str | None = "15 minutes", sort: bool = True) -> DataFrame:
    """Views of one category per (window, location), most viewed first across all windows.

    Sorting is only legal for a stream in complete mode, whose state keeps every window; pass
    ``sort=False`` to run it in update mode with bounded state.
    """
    counts = tumbling_counts(filter_category(events, category), width, ["location"], delay)
    return counts.orderBy(F.col("count").desc()) if sort else counts


def device_usage(events: DataFrame) -> DataFrame:
    """Views per device type since the start, with no window; undecodable messages count under NULL."""
    return events.groupBy("device_type").agg(F.count(F.lit(1)).alias("count"))


def distinct_window_sessions(events: DataFrame, width: str = "5 minutes", delay: str | None = None) -> DataFrame:
    """Distinct (window, location, session_id) triples; a NULL session is one value.

    Deduplicating before counting makes the result independent of how a stream is cut into
    micro-batches (re-adding an aggregate's whole state every batch would over-count). The shuffle
    is keyed on the whole triple, so a busy location spreads over many tasks. A stream has no map-side
    step for this, so there most repeats of a busy session are dropped where they are read; the state
    holds each triple once.
    """
    usable = events.where(F.col("event_time").isNotNull())
    if events.isStreaming:
        placed = usable.select(F.window("event_time", width)["start"].alias("start"), "location", "session_id", "event_time")
        usable = placed.mapInArrow(_latest_of_equals, placed.schema)
    timed = bound_lateness(usable, delay) if delay else usable
    triples = timed.select(F.window("event_time", width).alias("window"), "location", "session_id")
    return triples.dropDuplicates(["window", "location", "session_id"])


def _latest_of_equals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row, with the latest time, for those equal in all columns but the last."""
    for batch in batches:
        *keys, time = batch.schema.names
        latest = pa.Table.from_batches([batch]).group_by(keys).aggregate([(time, "max")])
        yield from latest.rename_columns([*keys, time]).to_batches()


def active_sessions(events: DataFrame, width: str = "5 minutes", delay: str | None = None) -> DataFrame:
    """Per location, distinct (window, session) pairs seen so far, summed over windows.

    ``delay=None`` keeps late events (and all deduplication state); a delay bounds the state by
    dropping events behind the watermark.
    """
    triples = distinct_window_sessions(events, width, delay)
    return triples.groupBy("location").agg(F.count(F.lit(1)).alias("count"))


def sessions_per_window(events: DataFrame, width: str = "5 minutes", delay: str | None = None) -> DataFrame:
    """Distinct sessions per (window, location); NULL session counts as one value."""
    triples = distinct_window_sessions(events, width, delay)
    return triples.groupBy("window", "location").agg(F.count(F.lit(1)).alias("active_sessions"))


def threshold_alerts(counts: DataFrame, threshold: int) -> DataFrame:
    """Rows whose count is strictly above the threshold."""
    return counts.where(F.col("count") > F.lit(threshold))


def article_window_counts(events: DataFrame, width: str = "10 minutes", delay: str | None = None) -> DataFrame:
    """Views per article in every window, without a threshold."""
    return tumbling_counts(events, width, ["article_id"], delay)


def article_spikes(events: DataFrame, width: str = "10 minutes", threshold: int = 250,
                   delay: str | None = "10 minutes") -> DataFrame:
    """Articles viewed more than ``threshold`` times within one window."""
    return threshold_alerts(tumbling_counts(events, width, ["article_id"], delay), threshold)


def bot_users(events: DataFrame, width: str = "1 minute", threshold: int = 20,
              delay: str | None = "1 minute") -> DataFrame:
    """Users sending more than ``threshold`` views within one window; a burst crossing a window
    boundary counts in each window separately."""
    return threshold_alerts(tumbling_counts(events, width, ["user_id"], delay), threshold)
