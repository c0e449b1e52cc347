"""Readers and writers: trip CSV, topic messages, stored reports and named tables."""

from meterline.sources.messages import read_message_stream, single_file_glob
from meterline.sources.reports import read_report, write_report
from meterline.sources.tables import read_table
from meterline.sources.trips import (
    parse_trip_line,
    preview,
    raw_trips_from_lines,
    read_raw_trips,
    read_trips,
    trips_from_lines,
)

__all__ = [
    "parse_trip_line",
    "preview",
    "raw_trips_from_lines",
    "read_message_stream",
    "read_raw_trips",
    "read_report",
    "read_table",
    "read_trips",
    "single_file_glob",
    "trips_from_lines",
    "write_report",
]
