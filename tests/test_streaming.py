"""Decoding rules and monitors, on messages built here and replayed over several micro-batches.

Every message payload in this file is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from meterline.plans import monitors as jobs
from meterline.schemas import MESSAGE_SCHEMA
from meterline.streaming import monitors as mon
from meterline.streaming.decode import decode_audit, decode_events
from meterline.streaming.runner import StreamRun, complete_result, final_updates, run_until_caught_up

BASE = dt.datetime(2025, 11, 3, 0, 0, 0)


def _view(ts, user="u1", article="a1", category="finance", location="Spain", device="mobile", session="s1"):
    return json.dumps({"user_id": user, "article_id": article, "timestamp": ts, "category": category,
                       "location": location, "device_type": device, "session_id": session})


def _messages(spark, payloads, start_offset=0):
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((None, value, "news_events", 0, start_offset + i, BASE, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


class Replay:
    """Appends message files to a landing folder; each run of a monitor consumes the new ones."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.batches = 0
        self.offset = 0

    def add(self, payloads):
        df = _messages(self.spark, payloads, self.offset)
        self.offset += len(payloads)
        df.coalesce(1).write.parquet(os.path.join(self.folder, f"b{self.batches:03d}"))
        self.batches += 1

    def events(self):
        return jobs.event_stream(self.spark, path=os.path.join(self.folder, "*", "*.parquet"))


def test_decode_binds_exact_keys_and_keeps_text(spark):
    payloads = [
        _view("2025-11-03T00:00:49.000Z"),
        '{"User_Id": "x", "user_id": 42, "Device_Type": "tablet", "timestamp": "2025-11-03 00:05:30"}',
        '{"user_id": "u2", "location": " Mexico", "category": "Finance", "timestamp": "2025-11-03T01:22:54+01:00"}',
        '{"user_id": "u3", "timestamp": "1762133455"}',
        '{"user_id": "u4", "timestamp": "2025-13-01T00:00:00Z"}',
        "[]",
        "null",
        '{"user_id": "u5"',
        "not json at all",
        "{}",
        None,
    ]
    rows = decode_events(_messages(spark, payloads)).collect()
    assert rows[0]["event_time"] == dt.datetime(2025, 11, 3, 0, 0, 49)
    assert rows[1]["user_id"] == "42" and rows[1]["device_type"] is None
    assert rows[1]["event_time"] == dt.datetime(2025, 11, 3, 0, 5, 30)
    assert rows[2]["location"] == " Mexico" and rows[2]["category"] == "Finance"
    assert rows[2]["event_time"] == dt.datetime(2025, 11, 3, 0, 22, 54)
    assert rows[3]["user_id"] == "u3" and rows[3]["event_time"] is None
    assert rows[4]["event_time"] is None
    for row in rows[5:]:
        assert all(v is None for v in row)


def test_decode_audit_counts_every_outcome(spark):
    payloads = [_view("2025-11-03T00:00:49Z"), _view("garbage"), "[]", "{}", "truncated {", None, None]
    got = {r["outcome"]: r["messages"] for r in decode_audit(_messages(spark, payloads)).collect()}
    assert got == {"null_value": 2, "not_object": 2, "no_event_time": 2, "ok": 1}
    empty = {r["outcome"]: r["messages"] for r in decode_audit(_messages(spark, [_view("2025-11-03T00:00:49Z")])).collect()}
    assert empty == {"null_value": 0, "not_object": 0, "no_event_time": 0, "ok": 1}


def test_window_boundaries_are_half_open(spark):
    events = decode_events(_messages(spark, [_view("2025-11-03T00:04:59Z"), _view("2025-11-03T00:05:00Z")]))
    rows = mon.article_window_counts(events, "5 minutes").collect()
    assert sorted((r["window"]["start"], r["count"]) for r in rows) == [
        (dt.datetime(2025, 11, 3, 0, 0), 1),
        (dt.datetime(2025, 11, 3, 0, 5), 1),
    ]


def test_active_sessions_do_not_over_count_across_micro_batches(spark, scratch):
    """A session seen again in the same window adds nothing; a later window adds one."""
    replay = Replay(spark, os.path.join(scratch, "landing"))
    run = StreamRun(os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint"))
    steps = [
        ([_view("2025-11-03T10:01:00Z", session="a"), _view("2025-11-03T10:02:00Z", session="b")], 2),
        ([_view("2025-11-03T10:03:00Z", session="a")], 2),
        ([_view("2025-11-03T11:01:00Z", session="a")], 3),
        ([_view("2025-11-03T10:04:00Z", session="c")], 4),
    ]
    for payloads, expected in steps:
        replay.add(payloads)
        result = jobs.active_sessions_stream(replay.events(), run)
        assert {r["location"]: r["count"] for r in result.collect()} == {"Spain": expected}


def test_sessions_per_window_counts_null_session_once(spark):
    payloads = [_view("2025-11-03T10:01:00Z", session=None), _view("2025-11-03T10:02:00Z", session=None),
                _view("2025-11-03T10:03:00Z", session="s")]
    rows = mon.sessions_per_window(decode_events(_messages(spark, payloads))).collect()
    assert [r["active_sessions"] for r in rows] == [2]


def test_update_mode_drops_events_behind_the_watermark(spark, scratch):
    replay = Replay(spark, os.path.join(scratch, "landing"))
    run = StreamRun(os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint"))
    replay.add([_view("2025-11-03T12:00:00Z", article="x")])
    jobs.late_dropping_window_counts(replay.events(), run)
    replay.add([_view("2025-11-03T12:00:30Z", article="x")])
    jobs.late_dropping_window_counts(replay.events(), run)
    replay.add([_view("2025-11-03T11:00:00Z", article="x")])
    final = {(r["window"]["start"], r["article_id"]): r["count"] for r in
             jobs.late_dropping_window_counts(replay.events(), run).collect()}
    assert final == {(dt.datetime(2025, 11, 3, 12, 0), "x"): 2}


def test_complete_mode_keeps_late_events(spark, scratch):
    replay = Replay(spark, os.path.join(scratch, "landing"))
    run = StreamRun(os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint"))
    replay.add([_view("2025-11-03T12:00:00Z", location="Chile")])
    result = mon.category_by_location(replay.events(), "finance", "15 minutes", "15 minutes")
    run_until_caught_up(result, "complete", run)
    replay.add([_view("2025-11-03T11:00:00Z", location="Chile")])
    result = mon.category_by_location(replay.events(), "finance", "15 minutes", "15 minutes")
    run_until_caught_up(result, "complete", run)
    assert sorted(r["count"] for r in complete_result(spark, run).collect()) == [1, 1]


@pytest.mark.parametrize("monitor,key,threshold,width", [
    (mon.article_spikes, "article_id", 250, "10 minutes"),
    (mon.bot_users, "user_id", 20, "1 minute"),
])
def test_alerts_fire_strictly_above_threshold(spark, scratch, monitor, key, threshold, width):
    hot = [_view("2025-11-03T12:00:10Z", article="hot", user="hot") for _ in range(threshold + 1)]
    edge = [_view("2025-11-03T12:00:20Z", article="edge", user="edge") for _ in range(threshold)]
    replay = Replay(spark, os.path.join(scratch, "landing"))
    replay.add(hot + edge)
    run = StreamRun(os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint"))
    run_until_caught_up(monitor(replay.events()), "update", run)
    rows = final_updates(spark, run, ["window", key]).collect()
    assert [(r[key], r["count"]) for r in rows] == [("hot", threshold + 1)]


def test_device_usage_counts_undecodable_messages_under_null(spark):
    payloads = [_view("2025-11-03T12:00:10Z", device="mobile"), _view("x", device="Mobile"), "junk", None]
    got = {r["device_type"]: r["count"] for r in mon.device_usage(decode_events(_messages(spark, payloads))).collect()}
    assert got == {"mobile": 1, "Mobile": 1, None: 2}


def test_stream_and_batch_agree_on_the_table(spark, sf0001):
    streamed = {tuple(r) for r in jobs.device_usage_monitor(spark, sf0001).collect()}
    batch = {tuple(r) for r in mon.device_usage(jobs.events_batch(spark, sf0001)).collect()}
    assert streamed == batch


def test_any_sink_with_a_checkpoint(spark, scratch):
    from meterline.streaming.runner import write_stream

    replay = Replay(spark, os.path.join(scratch, "landing"))
    replay.add([_view("2025-11-03T12:00:10Z", device="tablet"), _view("2025-11-03T12:00:11Z", device="tablet")])
    query = write_stream(mon.device_usage(replay.events()), "complete", sink="memory",
                         checkpoint=os.path.join(scratch, "checkpoint"), query_name="device_usage_test")
    try:
        query.processAllAvailable()
        assert {tuple(r) for r in spark.table("device_usage_test").collect()} == {("tablet", 2)}
    finally:
        query.stop()


def test_monitor_over_no_messages_returns_an_empty_table(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    events = jobs.event_stream(spark, path=landing)
    run = StreamRun(os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint"))
    result = jobs.active_sessions_stream(events, run)
    assert result.columns == ["location", "count"] and result.count() == 0
    alerts = StreamRun(os.path.join(scratch, "alerts"), os.path.join(scratch, "alerts-checkpoint"))
    run_until_caught_up(mon.bot_users(jobs.event_stream(spark, path=landing)), "update", alerts)
    assert final_updates(spark, alerts, ["window", "user_id"]).count() == 0


def test_kafka_source_is_requested_by_format(spark):
    """The Kafka connector is not installed here: asking for it must fail loudly, not fall back."""
    from meterline.sources import read_message_stream

    with pytest.raises(Exception, match="(?i)kafka"):
        read_message_stream(spark, "kafka", **{"kafka.bootstrap.servers": "localhost:9092"})


def test_file_replay_needs_a_path(spark):
    from meterline.sources import read_message_stream

    with pytest.raises(ValueError):
        read_message_stream(spark, "parquet")


def test_object_test_agrees_with_the_audit(spark):
    from meterline.functions import is_json_object, message_text
    from meterline.streaming.decode import with_event_time

    payloads = ['{"a": 1}', "{}", "[]", "null", '{"a":', "junk", "  {}  ", None]
    msgs = _messages(spark, payloads)
    flags = [r[0] for r in msgs.select(is_json_object(message_text("value"))).collect()]
    assert flags == [True, True, False, False, False, False, True, None]
    timed = with_event_time(spark.createDataFrame([("2025-11-03T00:00:49Z",), ("1762133455",)], "timestamp string"))
    assert [r["event_time"] for r in timed.collect()] == [dt.datetime(2025, 11, 3, 0, 0, 49), None]


def test_audit_is_not_fooled_by_a_payload_key_named_like_parser_fields(spark):
    payloads = ['{"_corrupt_record": "x", "timestamp": "2025-11-03T00:00:49Z"}']
    got = {r["outcome"]: r["messages"] for r in decode_audit(_messages(spark, payloads)).collect()}
    assert got["ok"] == 1


def test_only_one_whole_json_object_is_an_event(spark):
    """Made-up messages; only the first two texts are single JSON objects."""
    from meterline.streaming.decode import decode_audit, decode_events

    good = '{"user_id":"a","timestamp":"2025-11-03T10:00:00Z"}'
    texts = [good, "{}", good + " trailing", good + good, good + "," + good, good + "]", '{},"x":{}', "{'user_id':'a'}", "[]", "null",
             "1", "[" + good + "]", "", None]
    messages = spark.createDataFrame([(i, t.encode() if t is not None else None) for i, t in enumerate(texts)], "n int, value binary")
    assert [r["user_id"] for r in decode_events(messages).collect()] == ["a"] + [None] * 13
    assert {r["outcome"]: r["messages"] for r in decode_audit(messages).collect()} == {
        "null_value": 1, "not_object": 11, "no_event_time": 1, "ok": 1}


def test_event_time_ends_with_the_text(spark):
    from meterline.functions import iso_event_time

    df = spark.createDataFrame([("2025-11-03T10:00:00Z\n",), ("2025-11-03T10:00:00\n",), ("2025-11-03T10:00:00Z",)], "t string")
    assert [r[0] is None for r in df.select(iso_event_time("t")).collect()] == [True, True, False]


def test_state_holds_each_session_once_and_repeats_are_dropped_where_read(spark, scratch):
    from meterline.streaming.monitors import distinct_window_sessions

    events = spark.range(3000).selectExpr("timestamp'2025-11-03 10:00:00' as event_time", "'Spain' as location",
                                          "if(id % 1000 = 0, 't', 's') as session_id")
    events.repartition(4).write.parquet(f"{scratch}/events")
    stream = spark.readStream.schema(events.schema).parquet(f"{scratch}/events")
    query = distinct_window_sessions(stream).writeStream.format("noop").option(
        "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    operator, = query.lastProgress["stateOperators"]
    assert operator["numRowsTotal"] == 2
    assert operator["customMetrics"]["numDroppedDuplicateRows"] <= 2 * 4
