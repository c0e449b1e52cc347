"""Column expressions shared by the operators and monitors."""

from meterline.functions.calendar import (
    DAY_PARTS,
    TRIP_TIME_PATTERN,
    WEEKDAY_NAMES,
    hour_category,
    parse_trip_time,
    weekday_name,
    weekday_position,
    weekend_flag,
    whole_minutes_between,
)
from meterline.functions.events import is_json_object, iso_event_time, message_text, parse_event_json
from meterline.functions.geo import QUADRANT_LABELS, haversine_miles, quadrant

__all__ = [
    "DAY_PARTS",
    "QUADRANT_LABELS",
    "TRIP_TIME_PATTERN",
    "WEEKDAY_NAMES",
    "haversine_miles",
    "hour_category",
    "is_json_object",
    "iso_event_time",
    "message_text",
    "parse_event_json",
    "parse_trip_time",
    "quadrant",
    "weekday_name",
    "weekday_position",
    "weekend_flag",
    "whole_minutes_between",
]
