"""How strongly readers' paths lead to each article: a random-surfer rank over the steps of their visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.tables import stored

#: Longest pause between two views of one step, in seconds.
PAUSE = 1800


def article_steps(views: DataFrame) -> DataFrame:
    """Steps ``source``, ``target`` and their number, from a view's article to that of the reader's next view.

    ``views`` has ``user_id``, ``article_id`` and ``event_time``. A step takes at most half an hour and leads to another
    article; views at the same time are in order of their article. The next view is in the same half hour of
    the clock or is the first in the next one, so only views of half an hour are ever put in order.
    """
    seen = F.struct("event_time", "article_id")
    placed = views.select("user_id", seen.alias("view"), F.floor(F.unix_timestamp("event_time") / PAUSE).alias("slot"))
    follower = F.lead("view").over(Window.partitionBy("user_id", "slot").orderBy("view"))
    firsts = placed.groupBy("user_id", (F.col("slot") - 1).alias("slot")).agg(F.min("view").alias("first"))
    followed = placed.withColumn("next", follower).join(firsts, ["user_id", "slot"], "left").select(
        "view", F.coalesce("next", "first").alias("next"))
    pause = F.unix_micros("next.event_time") - F.unix_micros("view.event_time")
    steps = followed.where((pause <= PAUSE * 1_000_000) & (F.col("next.article_id") != F.col("view.article_id")))
    return steps.groupBy(F.col("view.article_id").alias("source"), F.col("next.article_id").alias("target")).agg(
        F.count(F.lit(1)).alias("steps"))


def article_path_rank(views: DataFrame, follow: float = 0.85, precision: float = 1e-5, most_rounds: int = 100) -> DataFrame:
    """``article_id``, ``arrivals`` (steps that lead to it) and ``score`` for every article of ``views``.

    The score is the share of moves that end at the article for a reader who follows a random step with probability
    ``follow`` and otherwise, or where no step leaves, jumps to any article. Scores add up to 1. Rounds are stored
    and end when the scores together change by less than ``precision``.
    """
    known = views.where("user_id is not null and article_id is not null and event_time is not null")
    steps = stored(article_steps(known), "steps")
    leaving = steps.groupBy("source").agg(F.sum("steps").alias("leaving"))
    shares = stored(steps.join(leaving, "source").select("source", "target", (F.col("steps") / F.col("leaving")).alias("share")), "step-shares")
    arrivals = steps.groupBy(F.col("target").alias("article_id")).agg(F.sum("steps").alias("arrivals"))
    articles = stored(known.select("article_id").distinct().join(arrivals, "article_id", "left").select(
        "article_id", F.coalesce("arrivals", F.lit(0)).alias("arrivals")), "articles")
    n = articles.count()
    ranked = articles.withColumn("score", F.lit(1.0 / max(n, 1)))
    for _ in range(most_rounds if n else 0):
        followed = shares.join(ranked, F.col("source") == F.col("article_id")).groupBy("target").agg(
            F.sum(F.col("share") * F.col("score") * follow).alias("led"))
        moved = ranked.join(followed, F.col("article_id") == F.col("target"), "left").select(
            "article_id", "arrivals", F.col("score").alias("before"), F.coalesce("led", F.lit(0.0)).alias("led"))
        moved = stored(moved, "path-rank")
        # What no step carries on is shared by all articles.
        jump = (1 - moved.agg(F.sum("led")).first()[0]) / n
        scored = moved.withColumn("score", F.col("led") + jump)
        ranked = scored.select("article_id", "arrivals", "score")
        if scored.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] < precision:
            break
    return ranked
