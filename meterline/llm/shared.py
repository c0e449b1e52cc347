"""Helpers shared by the corpus operators: word splitting, ASCII lower-casing and free column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the control characters 9 to 13."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until no column is called so."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name
