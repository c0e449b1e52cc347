"""Column expressions for article-view messages: JSON decoding and ISO-8601 event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from meterline.schemas import EVENT_SCHEMA

# ISO-8601 date-time accepted as an event time: date, 'T' or space, time with an optional
# fraction, then an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(value="value") -> Column:
    """The message payload as UTF-8 text."""
    return _col(value).cast("string")


_END = "__meterline_end"
_ENCLOSED = ArrayType(StructType([*EVENT_SCHEMA.fields, StructField(_END, BooleanType(), True)]))


def parse_enclosed(text) -> Column:
    """Parse message text between the brackets of an array that ends in a marker object.

    Only text that is exactly one JSON value leaves the marker as the second of two elements, so
    trailing text, a second object or a stray bracket cannot pass. Read the event with
    :func:`enclosed_event`, from a column that holds the parse: each use of this expression parses again.
    """
    enclosed = F.concat(F.lit("["), _col(text), F.lit(f',{{"{_END}":true}}]'))
    return F.from_json(enclosed, _ENCLOSED, {"allowSingleQuotes": "false"})


def enclosed_event(parsed) -> Column:
    """The event fields of a :func:`parse_enclosed` column; NULL if the text was not one JSON object."""
    parsed = _col(parsed)
    whole = (F.size(parsed) == 2) & F.coalesce(F.get(parsed, F.lit(1))[_END], F.lit(False))
    return F.when(whole, F.get(parsed, F.lit(0)))


def parse_event_json(text) -> Column:
    """Parse a JSON object into the seven event fields.

    Keys bind by exact, case-sensitive name; other keys are ignored; a JSON number becomes its text.
    Text that is not exactly one JSON object (junk, truncated, an array, null, two objects) gives NULL.
    """
    return enclosed_event(parse_enclosed(text))


def is_json_object(text) -> Column:
    """True when the text parses as one JSON object ('{}' included), false otherwise, NULL for NULL."""
    return F.when(_col(text).isNotNull(), parse_event_json(text).isNotNull())


def iso_event_time(text) -> Column:
    """Event time from ISO-8601 text; no offset means UTC. Epoch digits and anything else give NULL.

    Spark's own string-to-timestamp cast is more lenient (date only, one-digit hours, padding), so the
    text is first checked against the ISO form, and a missing offset is made explicit.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))
