"""How users move: which sites they reach, what they search next, and what is newly hot.

One user, site or query can hold a large share of all clicks.  So every report first
counts (site, query, user) or (user, hour) groups, and the final step sees few rows a key."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import start_of_hour
from searchlens.operators import rank
from searchlens.session import materialize


def site_of(url: Column) -> Column:
    """The host of a URL, as it stands there, with ASCII letters in lower case."""
    host = F.regexp_extract(F.regexp_replace(url, "\\A(?i:https?://)", ""), "\\A[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def site_traffic(searches: DataFrame) -> DataFrame:
    """Per site: ``clicks``, distinct ``users`` and ``queries``, and the ``top_query`` by clicks."""
    groups = materialize(searches.select(site_of(F.col("url")).alias("site"), "query", "user_id")
                         .where("site <> ''").groupBy("site", "query", "user_id")
                         .agg(F.count(F.lit(1)).alias("clicks")), "site_groups")
    users = groups.select("site", "user_id").distinct().groupBy("site").agg(
        F.count(F.lit(1)).alias("users"))
    queries = groups.groupBy("site", "query").agg(F.sum("clicks").alias("clicks")).groupBy("site").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("queries"),
        F.max(F.struct("clicks", "query")).alias("top"))
    return queries.join(users, "site").select(
        "site", "clicks", "users", "queries", F.col("top.query").alias("top_query"))


def next_queries(timed: DataFrame, k: int, gap_seconds: int = 1800) -> DataFrame:
    """The ``k`` queries that most users searched right after each query, within the gap.

    A user's searches are put in order within each hour only.  One row per user and hour
    then carries the step to the user's next hour, so a crawler is spread over many tasks."""
    event = F.struct("event_time", "query")
    events = materialize(timed.where("event_time IS NOT NULL").select(
        "user_id", "event_time", "query").distinct().withColumn(
        "hour", start_of_hour(F.col("event_time"))), "events")
    within = Window.partitionBy("user_id", "hour").orderBy("event_time", "query")
    steps = events.select("user_id", event.alias("now"), F.lead(event).over(within).alias("then"))
    borders = events.groupBy("user_id", "hour").agg(F.min(event).alias("first"), F.max(event).alias("now"))
    across = borders.select("user_id", "now", F.lead("first").over(
        Window.partitionBy("user_id").orderBy("hour")).alias("then"))
    latest = F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("now.event_time"))
    taken = steps.unionByName(across).where(
        (F.col("then.query") != F.col("now.query")) & (F.col("then.event_time") <= latest)).select(
        "user_id", F.col("now.query").alias("query"), F.col("then.query").alias("next_query")).distinct()
    users = taken.groupBy("query", "next_query").agg(F.count(F.lit(1)).alias("users"))
    return rank.top_k_per_key(users, "query", k, "users", "next_query")


def rising_queries(daily: DataFrame, k: int) -> DataFrame:
    """The ``k`` queries of each day that grew most since the day before.

    ``daily`` has ``day, query, cnt``.  Days without a day before them in the table have no rows."""
    yesterday = daily.select(F.date_add("day", 1).alias("day"), "query", F.lit(0).alias("cnt"),
                             F.col("cnt").alias("before"))
    grown = daily.select("day", "query", "cnt", F.lit(0).alias("before")).unionByName(yesterday).groupBy(
        "day", "query").agg(F.sum("cnt").alias("cnt"), F.sum("before").alias("before")).withColumn(
        "rise", F.col("cnt") - F.col("before")).where("cnt > 0 AND rise > 0")
    follows = daily.select(F.date_add("day", 1).alias("day")).distinct()
    return rank.top_k_per_key(grown.join(follows, "day", "left_semi"), "day", k, "rise", "query")
