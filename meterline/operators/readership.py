"""Reading behaviour from article views that are each listed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reader_visits(views: DataFrame) -> DataFrame:
    """Group each user's views into visits that end after 30 minutes without a view.

    Views in one half-hour slot always belong together, so views are first reduced to slots. Only a
    user's slots are put in order, of which even the busiest user has at most 48 a day.
    """
    known = views.where("user_id is not null and event_time is not null")
    slots = known.groupBy("user_id", F.window("event_time", "30 minutes")["start"].alias("slot"), "article_id").agg(
        F.count(F.lit(1)).alias("views"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    spans = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + F.expr("interval 30 minutes"), F.lit(True))
    opened = spans.withColumn("opened", F.when(starts, F.col("first")))
    visits = opened.select("user_id", "slot", F.last("opened", ignorenulls=True).over(order).alias("visit_start"))
    return slots.join(visits, ["user_id", "slot"]).groupBy("user_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("views").alias("views"), F.count_distinct("article_id").alias("articles"),
        F.min(F.when(F.col("first") == F.col("visit_start"), F.col("article_id"))).alias("entry_article"))


def daily_top_stories(views: DataFrame, bot_minutes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed articles per day and location, ties by article id.

    Views of a user within one of their ``bot_minutes`` (``window``, ``user_id``) are left out.
    """
    bots = bot_minutes.select("user_id", F.col("window.start").alias("minute"))
    human = (
        views.where("article_id is not null").withColumn("minute", F.window("event_time", "1 minute")["start"])
        .join(bots, ["user_id", "minute"], "left_anti")
    )
    counts = human.groupBy("event_date", "location", "article_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("readers"))
    best = Window.partitionBy("event_date", "location").orderBy(F.col("views").desc(), "article_id")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("event_date", "location", "rank", "article_id", "views", "readers")


def reader_retention(views: DataFrame) -> DataFrame:
    """Readers by the day of their first view, and how many of them return so many days later.

    A reader's days are gathered first, of which there are few however much they read. Views without a
    user are ignored; days on which nobody returns have no row.
    """
    days = views.where("user_id is not null").groupBy("user_id").agg(F.collect_set("event_date").alias("days"))
    later = days.select(F.array_min("days").alias("first_date"), F.explode("days").alias("day"))
    returned = later.groupBy("first_date", F.date_diff("day", "first_date").alias("days_later")).agg(F.count(F.lit(1)).alias("returned"))
    readers = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_date"))
    return returned.select("first_date", "days_later", readers.alias("readers"), "returned", (F.col("returned") / readers).alias("share"))
