"""Removal of boilerplate lines, recognised by the number of distinct sites that show them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import free_name
from meterline.sources.tables import stored

#: Relative error of the sketches; each takes 13 words of memory.
SKETCH_ERROR = 0.1


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and surrounding or repeated white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, "[ \\t-\\r]+", " "))))


def boilerplate_lines(lines: DataFrame, min_sites: int = 8) -> DataFrame:
    """Keys of those ``lines`` (``key``, ``site``) that at least ``min_sites`` distinct sites show.

    HyperLogLog sketches per key decide the clear cases. Keys within four standard errors of the
    threshold are counted exactly. Null sites do not count.
    """
    spread = lines.groupBy("key").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
    margin = 4 * SKETCH_ERROR * min_sites
    spread = spread.where(F.col("sites") >= min_sites - margin)
    clear = spread.where(F.col("sites") > min_sites + margin).select("key")
    near = spread.where(F.col("sites") <= min_sites + margin)
    counted = (
        lines.join(near, "key", "left_semi").distinct().groupBy("key").agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites).select("key")
    )
    return clear.union(counted)


def remove_boilerplate(docs: DataFrame, min_sites: int = 8) -> DataFrame:
    """``docs`` with cross-site boilerplate lines taken out of ``text``, and ``lines_removed``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the site; its other columns pass through, and if one is called
    ``lines_removed``, the new column's name gets an underscore. Lines of
    any length count, except blank ones. A document of which only blank lines would remain is a copy of
    others rather than a page with boilerplate; it stays whole, for document-level deduplication to judge. A null text stays null. Rows that share a
    ``doc_id`` are cleaned by the lines found in any of them.
    """
    filled = lambda line: line.rlike(r"[^ \t-\r]")
    lines = docs.select("doc_id", F.col("source").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(filled(F.col("line"))).select("doc_id", "site", line_key(F.col("line")).alias("key"))
    # Stored first: the join can then deal the pages that show one common line over many tasks.
    shown = stored(boilerplate_lines(lines.select("key", "site"), min_sites), "boilerplate-lines")
    marked = (
        lines.select("doc_id", "key").join(shown, "key", "left_semi")
        .groupBy(F.col("doc_id").alias("marked_id")).agg(F.collect_set("key").alias("keys"))
    )
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(marked, F.col("doc.doc_id").eqNullSafe(F.col("marked_id")), "left")
    split = joined.withColumn("lines", F.when(F.col("keys").isNotNull(), F.split("doc.text", "\n")))
    good = split.withColumn("good", F.filter("lines", lambda x: ~(
        filled(x) & F.array_contains("keys", line_key(x)))))
    text = F.array_join("good", "\n")
    partly = F.coalesce(F.exists("good", filled), F.lit(False))
    cleaned = good.select(
        F.col("doc").withField("text", F.when(partly, text).otherwise(F.col("doc.text"))).alias("doc"),
        F.when(partly, F.size("lines") - F.size("good")).otherwise(0).alias("lines_removed"))
    return cleaned.select("doc.*", F.col("lines_removed").alias(free_name("lines_removed", docs.columns)))
