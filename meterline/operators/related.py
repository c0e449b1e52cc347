"""Articles read in the same sessions: an exact set-similarity join with the best partners per article."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.tables import stored


def related_articles(events: DataFrame, best: int = 10, least_shared: int = 2, block: int = 200) -> DataFrame:
    """For every article the ``best`` ones by the share of sessions that hold both among those that hold either.

    ``events`` has ``session_id`` and ``article_id``; rows without either are ignored, repeats count once. Pairs
    with fewer than ``least_shared`` common sessions are left out, equal similarities rank by id. An article can
    only meet partners where it occurs often enough, so rare ones are dropped before any pair is made. The
    articles of a session are dealt into blocks of about ``block``, and every two blocks are paired in a group of
    their own: a group makes at most some ``block`` squared pairs, however long the session is.
    """
    read = events.where("session_id is not null and article_id is not null").select("session_id", "article_id")
    read = stored(read.distinct(), "session-articles")
    spread = read.groupBy("article_id").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= least_shared)
    long = read.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    # Stored first: a join can then deal the rows of one popular article or long session over many tasks.
    joined = read.join(stored(spread, "article-sessions"), "article_id").join(stored(long, "long-sessions"), "session_id", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = joined.select("session_id", F.struct("article_id", "sessions").alias("article"), blocks.alias("blocks"),
                           F.pmod(F.xxhash64("article_id"), blocks).cast("int").alias("own"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    groups = met.groupBy("session_id", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("own") == low, F.col("article"))).alias("firsts"),
        F.collect_list(F.when(F.col("own") == high, F.col("article"))).alias("seconds"))
    pairs = groups.select("low", "high", F.explode("firsts").alias("a"), "seconds").select(
        "low", "high", "a", F.explode("seconds").alias("b")).where("low < high or a.article_id < b.article_id")
    shared = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count(F.lit(1)).alias("shared_sessions")).where(F.col("shared_sessions") >= least_shared)
    either = F.col("a.sessions") + F.col("b.sessions") - F.col("shared_sessions")
    linked = shared.withColumn("similarity", F.col("shared_sessions") / either)
    ways = F.array(*(F.struct(F.col(x)["article_id"].alias("article_id"), F.col(y)["article_id"].alias("related_article_id"))
                     for x, y in ("ab", "ba")))
    both = linked.select(F.inline(ways), "shared_sessions", "similarity")
    order = Window.partitionBy("article_id").orderBy(F.desc("similarity"), "related_article_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("article_id", "rank", "related_article_id", "shared_sessions", "similarity")
