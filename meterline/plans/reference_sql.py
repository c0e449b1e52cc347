"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each file in ``sql/`` is named after the job it checks and reads the tables as views under their
own names (``yellow_trips``, ``trip_records_raw``, ``news_messages``...). Times are converted to UTC
wall-clock values, and windows are epoch-aligned ``time_bucket`` intervals.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    """Every job with reference SQL, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
