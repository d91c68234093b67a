"""Who searches when: reach at every level of detail, returning users, and what users
do around the moment somebody looks at their persona."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.sketches import HLL_LG_K_GLOBAL


def audience_cube(searches: DataFrame, levels: list[str]) -> DataFrame:
    """``clicks`` and an estimate of distinct ``users`` for every combination of ``levels``,
    and with any of them left out (null).

    Clicks are read once.  Their most detailed groups each keep a sketch of their users, and
    the sketches are merged upwards, so no subtotal goes back to the clicks."""
    detailed = searches.groupBy(*levels).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_K_GLOBAL).alias("sketch"))
    return detailed.cube(*levels).agg(
        F.sum("clicks").alias("clicks"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("users"))


def retention(timed: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many search ``days_later`` days after it."""
    days = timed.where("event_time IS NOT NULL").select(
        "user_id", F.to_date("event_time").alias("day")).distinct()
    # A user has at most one row a day here, a crawler as well.
    first = F.min("day").over(Window.partitionBy("user_id"))
    return days.select(first.alias("first_day"), "day").groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))


def _bin(time: Column, seconds: int) -> Column:
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)
    return F.floor(since / seconds)


def activity_around(requests: DataFrame, timed: DataFrame, seconds: int = 1800) -> DataFrame:
    """For each request (``request_id, user_id, requested_at``), the user's clicks up to
    ``seconds`` ``before`` it, its own moment included, and up to ``seconds`` ``after`` it.

    Clicks are counted per user and second and dealt into bins as long as the interval.  A
    request meets the three bins around it only, so a crawler's clicks are not compared
    with all requests for its persona."""
    clicks = timed.where("event_time IS NOT NULL").groupBy("user_id", "event_time").agg(
        F.count(F.lit(1)).alias("n")).withColumn("bin", _bin(F.col("event_time"), seconds))
    at, when = F.col("requested_at"), F.col("event_time")
    near = requests.withColumn("bin", F.explode(F.sequence(
        _bin(at, seconds) - 1, _bin(at, seconds) + 1))).join(clicks, ["user_id", "bin"], "left")
    before = (when <= at) & (when >= F.timestamp_add("SECOND", F.lit(-seconds), at))
    after = (when > at) & (when <= F.timestamp_add("SECOND", F.lit(seconds), at))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0))
    return near.groupBy("request_id", "user_id").agg(total(before).alias("before"), total(after).alias("after"))
