"""Decoding topic messages into article-view events, and auditing what cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.events import (
    enclosed_event,
    iso_event_time,
    message_text,
    parse_enclosed,
)
from meterline.schemas import EVENT_FIELDS

# Decoding outcomes, in report order.
OUTCOMES = ("null_value", "not_object", "no_event_time", "ok")


def decode_events(messages: DataFrame, value: str = "value") -> DataFrame:
    """One event per message: the seven text fields and ``event_time``.

    Works on batch and streaming messages alike; a message that is NULL or not a JSON object yields
    NULL in every field. The parsed struct is unpacked by a one-element ``inline``: filters on the
    event fields (such as the non-NULL event time every windowed monitor needs) then stay above the
    parse, where a plain projection would let the optimizer copy the JSON parse into each pushed-down
    predicate and parse every message several times.
    """
    return decode_events_with(messages, value)


def decode_events_with(messages: DataFrame, value: str = "value", *carry: str) -> DataFrame:
    """:func:`decode_events`, carrying extra message columns (such as the receive time) along."""
    row = F.struct(*[F.col(c) for c in carry], parse_enclosed(message_text(value)).alias("_e"))
    parsed = messages.select(F.inline(F.array(row))).withColumn("_e", enclosed_event("_e"))
    fields = parsed.select(*carry, *[F.col("_e")[name].alias(name) for name in EVENT_FIELDS])
    return fields.withColumn("event_time", iso_event_time("timestamp"))


def with_event_time(events: DataFrame, text: str = "timestamp") -> DataFrame:
    """Add ``event_time`` parsed from ISO-8601 text (NULL for anything else)."""
    return events.withColumn("event_time", iso_event_time(text))


def filter_category(events: DataFrame, category: str = "finance") -> DataFrame:
    """Events of one category, by exact case-sensitive match."""
    return events.where(F.col("category") == F.lit(category))


def decode_with_outcome(messages: DataFrame, value: str = "value", *carry: str) -> DataFrame:
    """:func:`decode_events_with` plus the decoding ``outcome`` of each message, from the same parse."""
    row = F.struct(*[F.col(c) for c in carry], F.col(value).isNull().alias("_null"),
                   parse_enclosed(message_text(value)).alias("_e"))
    parsed = messages.select(F.inline(F.array(row))).withColumn("_e", enclosed_event("_e"))
    # A column of its own, so that the outcome and the event time share one reading of the text.
    parsed = parsed.withColumn("_time", iso_event_time(F.col("_e")["timestamp"]))
    outcome = (
        F.when(F.col("_null"), F.lit(OUTCOMES[0]))
        .when(F.col("_e").isNull(), F.lit(OUTCOMES[1]))
        .when(F.col("_time").isNull(), F.lit(OUTCOMES[2]))
        .otherwise(F.lit(OUTCOMES[3]))
    )
    fields = [F.col("_e")[name].alias(name) for name in EVENT_FIELDS]
    return parsed.select(*carry, *fields, F.col("_time").alias("event_time"), outcome.alias("outcome"))


def decode_audit(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages per decoding outcome, all four outcomes present (0 allowed).

    Each message is parsed once: text that is exactly one JSON object ('{}' included) is an event;
    arrays, null, numbers, junk, truncated text and text with anything after the object are not. One
    global aggregate of four conditional counts, then ``stack`` into rows: a single pass with no
    shuffle of keys.
    """
    tagged = decode_with_outcome(messages, value).select("outcome")
    counts = tagged.agg(*[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES])
    stack_args = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.select(F.expr(f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, messages)"))


# Arrival delay classes (broker receive time minus event time), upper bounds in seconds.
LATENESS_CLASSES = (("0-1 min", 60), ("1-10 min", 600), ("10-60 min", 3600), ("1-24 h", 86400))


def delivery_audit(messages: DataFrame) -> DataFrame:
    """One row: messages, distinct (key, value) payloads, re-deliveries (messages beyond the first
    of each payload) and payloads delivered more than once.

    Payloads are grouped by key and the SHA-256 digest of the value, so the shuffle carries 32 bytes
    per message instead of the whole JSON text (a 64-bit hash would collide among billions of
    messages; SHA-256 does not in practice). Counting is a grouped aggregate with map-side combine,
    so a payload re-sent many times stays one buffer per task.
    """
    digests = messages.select("key", F.sha2(F.col("value"), 256).alias("_digest"))
    per_payload = digests.groupBy("key", "_digest").agg(F.count(F.lit(1)).alias("_n"))
    return per_payload.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("messages"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_deliveries"),
        F.count_if(F.col("_n") > 1).alias("payloads_repeated"),
    )


def lateness_profile(messages: DataFrame, value: str = "value", received: str = "timestamp") -> DataFrame:
    """Messages per arrival-delay class, to choose watermark delays.

    The delay is the broker receive time minus the event time. Classes: 'no_event_time', 'early'
    (event time after receipt), the classes of LATENESS_CLASSES and '1 day or more'; every class is
    present (0 allowed) and the counts sum to the message count.
    """
    events = decode_events_with(messages.withColumnRenamed(received, "_received"), value, "_received")
    delay = F.unix_micros("_received") - F.unix_micros("event_time")
    label = F.when(F.col("event_time").isNull(), F.lit("no_event_time")).when(delay < 0, F.lit("early"))
    for name, seconds in LATENESS_CLASSES:
        label = label.when(delay < seconds * 1_000_000, F.lit(name))
    label = label.otherwise(F.lit("1 day or more"))
    names = ["no_event_time", "early", *[n for n, _ in LATENESS_CLASSES], "1 day or more"]
    tagged = events.select(label.alias("_class"))
    counts = tagged.agg(*[F.count_if(F.col("_class") == F.lit(n)).alias(f"_c{i}") for i, n in enumerate(names)])
    stack = ", ".join(f"{i + 1}, '{n}', `_c{i}`" for i, n in enumerate(names))
    return counts.select(F.expr(f"stack({len(names)}, {stack}) AS (position, lateness, messages)")).select(
        F.col("position").cast("int").alias("position"), "lateness", "messages"
    )
