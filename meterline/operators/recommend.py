"""Articles to recommend to every reader, from what was read together and what most readers chose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.related import related_articles
from meterline.sources.tables import stored


def popular_unread(read: DataFrame, count: int) -> DataFrame:
    """For every reader of ``read`` (distinct ``user_id``, ``article_id``) the ``count`` articles with most
    readers that they have not read; articles with equally many rank by id.

    Nobody can have read more of the top than the busiest reader did, so only that many articles and ``count``
    more are ranked. A reader's gaps among those are found from the ranks of what they read.
    """
    busiest = read.groupBy("user_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    order = (F.desc("readers"), "article_id")
    top = read.groupBy("article_id").agg(F.count(F.lit(1)).alias("readers")).orderBy(*order).limit(busiest + count)
    top = stored(top.withColumn("place", F.row_number().over(Window.orderBy(*order))), "popular-articles")
    placed = read.join(top, "article_id", "left")
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy(F.asc_nulls_last("place")))
    # A read article matters while fewer than ``count`` unread ones stand before it.
    early = F.when(F.col("place") - F.col("nth") < count, F.col("place"))
    taken = placed.withColumn("nth", nth).groupBy("user_id").agg(F.collect_list(early).alias("taken"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + count), "taken"), 1, count)
    return taken.select("user_id", F.explode(free).alias("place")).join(top, "place").select("user_id", "article_id", "readers")


def related_unread(read: DataFrame, related: DataFrame) -> DataFrame:
    """Unread articles per reader with their ``affinity``: the summed similarity to the articles read."""
    near = read.join(related.select("article_id", "related_article_id", "similarity"), "article_id")
    scored = near.groupBy("user_id", F.col("related_article_id").alias("article_id")).agg(F.sum("similarity").alias("affinity"))
    return scored.join(read, ["user_id", "article_id"], "left_anti")


def recommend_articles(views: DataFrame, day: str, count: int = 10, related_share: float = 0.3) -> DataFrame:
    """Recommend ``count`` unread articles for ``day`` to every reader with an earlier view.

    ``views`` has ``user_id``, ``article_id``, ``session_id`` and ``event_time``; rows without reader or article are
    ignored. Only views before ``day`` (UTC) are learned from. Up to ``related_share`` of a reader's list are the
    articles most similar to those they read, similar meaning read in the same sessions; the rest are the
    most read ones. Returns ``user_id``, ``rank`` (from 1), ``article_id`` and ``read_that_day``, whether the reader
    views it on ``day``. A list is shorter only if fewer unread articles exist.
    """
    start = F.lit(day).cast("date")
    known = views.where("user_id is not null and article_id is not null")
    past = known.where(F.col("event_time") < start)
    read = stored(past.select("user_id", "article_id").distinct(), "readers-articles")
    best = Window.partitionBy("user_id").orderBy(F.desc("affinity"), "article_id")
    # Stored first: the join can then deal the readers of one popular article over many tasks.
    similar = stored(related_articles(past), "similar-articles")
    related = related_unread(read, similar).withColumn("nth", F.row_number().over(best))
    related = related.where(F.col("nth") <= int(count * related_share))
    # An article from both lists counts once, so the popular ones alone could always fill the list.
    either = popular_unread(read, count).join(related, ["user_id", "article_id"], "full")
    order = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("nth"), F.desc("readers"), "article_id")
    chosen = either.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    that_day = known.where((F.col("event_time") >= start) & (F.col("event_time") < F.date_add(start, 1)))
    seen = that_day.select("user_id", "article_id", F.lit(True).alias("seen")).distinct()
    return chosen.join(seen, ["user_id", "article_id"], "left").select(
        "user_id", "rank", "article_id", F.coalesce("seen", F.lit(False)).alias("read_that_day"))
