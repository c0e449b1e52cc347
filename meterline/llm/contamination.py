"""Benchmark passages in a corpus, found through a positional inverted index.

A first pass counts the benchmark's terms in the corpus. The index then lists document and position of each benchmark
window's rarest terms. Their lists are shifted by the terms' places in the window and intersected, which leaves
few candidate places; those are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.shared import LOWER, UPPER, free_name
from meterline.sources.tables import stored


def terms_of(text: Column) -> Column:
    """Terms: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Windows of ``size`` consecutive terms of every item (``item_id``, ``text``), as ``item_id``, ``place``
    and ``terms``. A shorter item with terms is one window."""
    terms = items.select("item_id", terms_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    places = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return terms.select("item_id", "all", F.explode(places).alias("place")).select(
        "item_id", "place", F.slice("all", F.col("place"), size).alias("terms"))


def rarest_terms(docs: DataFrame, windows: DataFrame, rarest: int = 2) -> DataFrame:
    """The ``rarest`` terms of each different window by their count in ``docs``, stored.

    Returns ``window`` (a hash of its terms), ``term``, ``offset`` in the window and ``rank`` from 1, the rarest.
    Terms that the corpus lacks come first.
    """
    placed = windows.select("terms").distinct().select(F.xxhash64("terms").alias("window"), F.posexplode("terms").alias("offset", "term"))
    # Counted before the join, so that each task sends a term once, however common it is.
    counts = docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").count()
    order = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = placed.join(counts, "term", "left").withColumn("rank", F.row_number().over(order))
    return stored(ranked.where(F.col("rank") <= rarest).select("window", "term", "offset", "rank"), "rarest-terms")


def build_index(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stored postings (``term``, ``doc_id``, ``position``) of every ``term`` in ``wanted``."""
    postings = docs.select("doc_id", F.posexplode(terms_of(F.col("text"))).alias("position", "term"))
    return stored(postings.join(wanted.select("term").distinct(), "term").select("term", "doc_id", "position"), "postings")


def find_windows(docs: DataFrame, windows: DataFrame, rarest: int = 2, slop: int = 0) -> DataFrame:
    """Places (``doc_id``, ``start``, ``terms``) where the ``rarest`` terms of a window stand as they do in it.

    With ``slop`` each term after the rarest may stand up to that many positions away from its place:
    these are proximity matches. Terms that the corpus lacks rule a window out. Only the postings of the rarest
    terms are stored, so common words take no room in the index.
    """
    chosen = rarest_terms(docs, windows, rarest)
    # One bit per rank: repeated rows of a document add nothing to what has been met.
    bit = F.expr("shiftleft(1, rank - 1)")
    needed = chosen.groupBy("window").agg(F.bit_or(bit).alias("needed"))
    shifts = F.when(F.col("rank") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-slop), F.lit(slop)))
    anchors = chosen.join(needed, "window").select(
        "window", "needed", "offset", "term", bit.alias("bit"), F.explode(shifts).alias("shift"))
    met = (
        build_index(docs, chosen).join(anchors, "term")
        .groupBy("doc_id", "window", (F.col("position") - F.col("offset") + F.col("shift")).alias("start"))
        .agg(F.bit_or("bit").alias("met"), F.first("needed").alias("needed"))
    )
    different = windows.select("terms").distinct().withColumn("window", F.xxhash64("terms"))
    return met.where("met = needed").join(different, "window").select("doc_id", "start", "terms")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, others pass through) with the benchmark passages found in each text.

    Adds ``n_terms``, ``n_hit`` (terms inside an occurrence of a window of ``size`` terms of an item) and
    ``items``, the sorted distinct ``item_id`` values, as text, whose windows occur. ``near_items`` lists in
    the same way the items with a window whose terms all stand within ``slop`` positions of their places, counted
    from its rarest term; exact occurrences are among them. A null or empty text
    has no terms and an empty list. Rows that share a ``doc_id`` are each compared by their own text. Where an input
    column is called like a result, the result's name gets an underscore.
    """
    windows = item_windows(items, size)
    places = find_windows(docs, windows, slop=slop)
    owners = windows.groupBy("terms").agg(F.collect_set(F.col("item_id").cast("string")).alias("owners"))
    candidates = (
        places.join(owners, "terms").groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "terms", "owners"))).alias("places"))
    )
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(candidates, F.col("doc.doc_id").eqNullSafe(F.col("found_id")), "left")
    termed = joined.withColumn("terms", terms_of(F.col("doc.text")))
    close = lambda x: F.forall(F.transform(x["terms"], lambda term, i: F.array_contains(
        F.array(*(F.coalesce(F.get("terms", x["start"] + i + n), F.lit("")) for n in range(-slop, slop + 1))), term)), lambda y: y)
    termed = termed.withColumn("near", F.filter("places", close))
    exact = termed.withColumn("places", F.filter("places", lambda x: (x["start"] >= 0) & (
        F.slice("terms", F.greatest(x["start"], F.lit(0)) + 1, F.size(x["terms"])) == x["terms"])))
    covered = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, x: F.struct(
        (done["n"] + F.greatest(F.lit(0), x["start"] + F.size(x["terms"]) - F.greatest(done["end"], x["start"]))).alias("n"),
        F.greatest(done["end"], x["start"] + F.size(x["terms"])).alias("end")))
    owners_of = lambda places: F.coalesce(
        F.sort_array(F.array_distinct(F.flatten(F.transform(places, lambda x: x["owners"])))), F.array().cast("array<string>"))
    found = {"n_terms": F.size("terms").cast("long"), "n_hit": F.coalesce(covered["n"], F.lit(0)).cast("long"),
             "items": owners_of("places"), "near_items": owners_of("near")}
    return exact.select("doc.*", *(column.alias(free_name(name, docs.columns)) for name, column in found.items()))
