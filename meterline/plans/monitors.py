"""Article-view monitor jobs.

The streaming jobs subscribe to the message table as a stream (a file replay of the broker's
columns), decode it, run one monitor with its watermark and output mode, and return the final
result table. The batch jobs compute the same definitions over the whole table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import audience, paths, readership
from meterline.operators.recommend import recommend_articles
from meterline.operators.related import related_articles as most_related
from meterline.schemas import MESSAGE_SCHEMA
from meterline.session import rocksdb_state, table_path, use_utc
from meterline.sources import read_message_stream, read_table, single_file_glob
from meterline.sources.tables import stored
from meterline.streaming import monitors as mon
from meterline.streaming.archive import archive_views, distinct_views
from meterline.streaming.decode import decode_audit, decode_events, delivery_audit, lateness_profile
from meterline.streaming.surges import article_surges
from meterline.streaming.runner import StreamRun, complete_result, final_updates, run_until_caught_up

MESSAGES = "news_messages"


def message_stream(spark: SparkSession, tables_dir: str | None = None, path: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as a stream from the start: the message table of ``tables_dir``, or any folder/glob
    of message files given as ``path``."""
    use_utc(spark)
    source = path or single_file_glob(table_path(tables_dir, MESSAGES))
    return read_message_stream(spark, "parquet", source, max_files_per_trigger=max_files_per_trigger)


def event_stream(spark: SparkSession, tables_dir: str | None = None, path: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return decode_events(message_stream(spark, tables_dir, path, max_files_per_trigger))


def events_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages decoded as a batch."""
    use_utc(spark)
    return decode_events(read_table(spark, tables_dir, MESSAGES, schema=MESSAGE_SCHEMA))


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into seven text fields and a parsed event time."""
    return events_batch(spark, tables_dir)


def event_decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per decoding outcome (null_value, not_object, no_event_time, ok)."""
    use_utc(spark)
    return decode_audit(read_table(spark, tables_dir, MESSAGES, schema=MESSAGE_SCHEMA))


def finance_location_monitor(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Streaming finance views per location in 15-minute windows (complete mode), most viewed first."""
    result = mon.category_by_location(event_stream(spark, tables_dir), "finance", "15 minutes", "15 minutes")
    run = run_until_caught_up(result, "complete", run or StreamRun.fresh(spark, "finance_location_monitor"))
    return complete_result(spark, run).orderBy(F.col("count").desc())


def device_usage_monitor(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Streaming views per device type since the query started (complete mode)."""
    result = mon.device_usage(event_stream(spark, tables_dir))
    run = run_until_caught_up(result, "complete", run or StreamRun.fresh(spark, "device_usage_monitor"))
    return complete_result(spark, run)


def active_sessions_stream(events: DataFrame, run: StreamRun) -> DataFrame:
    """Run the active-sessions monitor (complete mode, no event dropped) until caught up."""
    run_until_caught_up(mon.active_sessions(events, "5 minutes", delay=None), "complete", run)
    return complete_result(events.sparkSession, run)


def active_sessions_monitor(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Streaming count per location of distinct (5-minute window, session) pairs, summed over windows."""
    return active_sessions_stream(event_stream(spark, tables_dir), run or StreamRun.fresh(spark, "active_sessions"))


def article_spike_monitor(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Streaming alerts on articles with more than 250 views in a 10-minute window (update mode)."""
    result = mon.article_spikes(event_stream(spark, tables_dir), "10 minutes", 250, "10 minutes")
    run = run_until_caught_up(result, "update", run or StreamRun.fresh(spark, "article_spike_monitor"))
    return final_updates(spark, run, ["window", "article_id"])


def bot_user_monitor(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Streaming alerts on users with more than 20 views within one minute (update mode)."""
    result = mon.bot_users(event_stream(spark, tables_dir), "1 minute", 20, "1 minute")
    run = run_until_caught_up(result, "update", run or StreamRun.fresh(spark, "bot_user_monitor"))
    return final_updates(spark, run, ["window", "user_id"])


def late_dropping_window_counts(events: DataFrame, run: StreamRun, width: str = "10 minutes",
                                delay: str = "10 minutes") -> DataFrame:
    """Views per article window in update mode, dropping events behind the watermark.

    The final row per window is its largest emitted count: the count over the events that arrived
    in time.
    """
    run_until_caught_up(mon.article_window_counts(events, width, delay), "update", run)
    return final_updates(events.sparkSession, run, ["window", "article_id"])


def article_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per article in every 10-minute window, without a threshold."""
    return mon.article_window_counts(events_batch(spark, tables_dir), "10 minutes")


def sessions_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active sessions per location in each 5-minute window."""
    return mon.sessions_per_window(events_batch(spark, tables_dir), "5 minutes")


def message_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, distinct payloads and re-deliveries: how much the monitors' counts include
    messages the broker delivered more than once."""
    use_utc(spark)
    return delivery_audit(read_table(spark, tables_dir, MESSAGES, schema=MESSAGE_SCHEMA))


def event_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per arrival-delay class (receive time minus event time), to choose the monitors'
    watermark delays from the data."""
    use_utc(spark)
    return lateness_profile(read_table(spark, tables_dir, MESSAGES, schema=MESSAGE_SCHEMA))


def event_archive(spark: SparkSession, tables_dir: str, run: StreamRun | None = None,
                  quarantine: str | None = None) -> DataFrame:
    """Stream the topic into a table of article views by date, each view once, unusable messages apart."""
    run = run or StreamRun.fresh(spark, "event_archive")
    return archive_views(message_stream(spark, tables_dir), run, quarantine or f"{run.table}-quarantine")


def views_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable view once, as a batch."""
    use_utc(spark)
    return distinct_views(read_table(spark, tables_dir, MESSAGES, schema=MESSAGE_SCHEMA))


def reader_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each reader, ended by 30 minutes without a view: how long and how much people read."""
    return readership.reader_visits(views_batch(spark, tables_dir))


def daily_top_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed articles per day and location without likely bots, for the morning report."""
    bots = mon.bot_users(events_batch(spark, tables_dir), "1 minute", 20, delay=None)
    return readership.daily_top_stories(views_batch(spark, tables_dir), bots)


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every article the ten most strongly read in the same sessions, for a 'readers also read' box."""
    return most_related(events_batch(spark, tables_dir))


def article_surge_monitor(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Streaming alerts on articles read over five times as often as in their own past day, from 20 views on."""
    with rocksdb_state(spark):
        return article_surges(message_stream(spark, tables_dir), run or StreamRun.fresh(spark, "article_surge_monitor"))


def category_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers that each two news categories shared in the week up to every day, from stored daily sketches."""
    return audience.audience_overlap(stored(audience.daily_audiences(views_batch(spark, tables_dir)), "audiences"))


def article_path_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles by how strongly readers' paths lead to them, to choose what to link and to place on the front page."""
    return paths.article_path_rank(views_batch(spark, tables_dir))


def reader_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the readers first seen on a day come back on later days."""
    return readership.reader_retention(views_batch(spark, tables_dir))


def reader_recommendations(spark: SparkSession, tables_dir: str, day: str = "2025-11-09") -> DataFrame:
    """Ten unread articles for every reader's start page on ``day``, learned from all earlier views."""
    views = views_batch(spark, tables_dir).select("user_id", "session_id", "article_id", "event_time")
    return recommend_articles(stored(views, "views"), day)
