"""Property test: message decoding against Python's JSON parser.

The messages are made up for the test, including deliberately malformed payloads.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.schemas import EVENT_FIELDS, MESSAGE_SCHEMA
from meterline.streaming.decode import decode_events

value = st.one_of(st.none(), st.text(max_size=8), st.integers(-10**6, 10**6))
key = st.sampled_from([*EVENT_FIELDS, "User_Id", "Device_Type", "extra"])
payload = st.one_of(
    st.dictionaries(key, value, max_size=9).map(json.dumps),
    st.sampled_from(["[]", "null", "{", '{"user_id": "x"', "junk", "42"]),
    st.none(),
)


def _expected(text):
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (None,) * len(EVENT_FIELDS)
    return tuple(None if doc.get(f) is None else str(doc[f]) for f in EVENT_FIELDS)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=25))
def test_fields_bind_by_exact_key(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "news_events", 0, i, dt.datetime(2025, 11, 3), 0)
            for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = [tuple(r) for r in decode_events(messages).select(*EVENT_FIELDS).collect()]
    assert got == [_expected(p) for p in payloads]
