"""Where and when taxis are wanted: an hourly pickup forecast, pickup hot spots and feature correlations."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.geo import CENTRE_LATITUDE, quadrant

QUADRANTS = ("NE", "NW", "SE", "SW")


def pickup_demand_forecast(trips: DataFrame, first: str = "2015-01-01", split: str = "2015-01-25",
                           end: str = "2015-02-01") -> DataFrame:
    """Actual and forecast pickups per quadrant and hour from ``split`` until before ``end``.

    The forecast is the quadrant's mean for that hour of the day, times the weekday's share of an average
    day in the whole city, both learnt from the days from ``first`` until before ``split``.
    """
    hour = F.date_trunc("hour", "tpep_pickup_datetime").alias("hour_start")
    place = quadrant("pickup_longitude", "pickup_latitude").alias("pickup_quadrant")
    counts = (
        trips.select(place, hour).where(F.col("pickup_quadrant").isin(*QUADRANTS))
        .where((F.col("hour_start") >= F.lit(first).cast("timestamp")) & (F.col("hour_start") < F.lit(end).cast("timestamp")))
        .groupBy("pickup_quadrant", "hour_start").agg(F.count(F.lit(1)).alias("pickups"))
    )
    hours = trips.sparkSession.sql(
        "select explode(sequence(timestamp(:first), timestamp(:end) - interval 1 hour, interval 1 hour)) as hour_start",
        {"first": first, "end": end})
    grid = hours.select(F.explode(F.array(*map(F.lit, QUADRANTS))).alias("pickup_quadrant"), "hour_start")
    filled = grid.join(counts, ["pickup_quadrant", "hour_start"], "left").select(
        "pickup_quadrant", "hour_start", F.coalesce("pickups", F.lit(0)).alias("actual"),
        F.hour("hour_start").alias("hour"), F.dayofweek("hour_start").alias("weekday"))
    past = filled.where(F.col("hour_start") < F.lit(split).cast("timestamp"))
    daily = past.groupBy("pickup_quadrant", "hour").agg(F.avg("actual").alias("usual"))
    weekly = past.groupBy("weekday").agg(F.avg("actual").alias("on_weekday"))
    overall = F.try_divide("on_weekday", past.agg(F.avg("actual")).scalar())
    coming = filled.where(F.col("hour_start") >= F.lit(split).cast("timestamp"))
    return coming.join(daily, ["pickup_quadrant", "hour"], "left").join(weekly, "weekday", "left").select(
        "pickup_quadrant", "hour_start", "actual",
        F.coalesce(F.col("usual") * overall, F.col("usual"), F.lit(0.0)).alias("forecast"))


def pickup_hotspots(trips: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """The ``n`` centres around which pickups gather, with the pickups nearest to each, busiest first.

    Equal points are counted once and weighted. Distances are planar, with longitudes scaled to the
    city's latitude.
    """
    scale = math.cos(math.radians(CENTRE_LATITUDE))
    points = (
        trips.where("pickup_latitude between 40.4 and 41.0 and pickup_longitude between -74.3 and -73.7")
        .groupBy("pickup_longitude", "pickup_latitude").agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("x", F.col("pickup_longitude") * scale)
    )
    placed = VectorAssembler(inputCols=["x", "pickup_latitude"], outputCol="point").transform(points).select("point", "weight")
    if placed.isEmpty():
        return trips.sparkSession.createDataFrame([], "hotspot int, longitude double, latitude double, pickups long")
    model = KMeans(k=n, seed=seed, maxIter=100, tol=1e-5, featuresCol="point", weightCol="weight").fit(placed)
    centres = [(i, float(x) / scale, float(y)) for i, (x, y) in enumerate(model.clusterCenters())]
    sizes = model.transform(placed).groupBy("prediction").agg(F.sum("weight").cast("long").alias("pickups"))
    found = sizes.join(trips.sparkSession.createDataFrame(centres, "prediction int, longitude double, latitude double"), "prediction")
    # At most n rows are left to rank.
    return found.agg(F.collect_list(F.struct("pickups", "longitude", "latitude")).alias("spots")).select(
        F.posexplode(F.sort_array("spots", asc=False)).alias("at", "spot")).select(
        (F.col("at") + 1).alias("hotspot"), "spot.longitude", "spot.latitude", "spot.pickups")


def correlations(rows: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Pearson correlation of every pair of ``columns``, in one pass; NULL if either never varies."""
    pairs = list(combinations(columns, 2))
    numbers = rows.select(*(F.col(c).cast("double").alias(c) for c in columns))
    spread = [F.stddev_pop(c).alias(f"sd_{c}") for c in columns]
    found = numbers.agg(*spread, *(F.covar_pop(a, b).alias(f"{a}|{b}") for a, b in pairs))
    value = lambda a, b: F.try_divide(F.col(f"{a}|{b}"), F.col(f"sd_{a}") * F.col(f"sd_{b}"))
    bounded = lambda x: F.when(x > 1, 1.0).when(x < -1, -1.0).otherwise(x)
    return found.select(F.inline(F.array(*(
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), bounded(value(a, b)).alias("correlation"))
        for a, b in pairs))))
