"""The three count views and what derives from them.

* ``query_counts``       -- clicks per whole query string;
* ``user_query_counts``  -- clicks per (user, whole query);
* ``term_user_counts``   -- occurrences per (segmented term, user).

Counts are of clicks: every search row adds one, repeats included.  All of
them are plain hash aggregations with a map-side partial count, so a hot key
(a crawler user, a popular query) is pre-aggregated in every task before the
shuffle instead of being shipped row by row.

Term counts are derived from ``user_query_counts`` joined to the terms of
each *distinct* query: every query is segmented once, and the join input is
the pre-aggregated (user, query) table instead of every click.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEW_COLUMNS = ["view", "zkey", "member", "cnt"]
HOT_LIST_KEY = "hotwordlist"


def query_counts(searches: DataFrame) -> DataFrame:
    return searches.groupBy("query").agg(F.count(F.lit(1)).alias("cnt"))


def user_query_counts(searches: DataFrame) -> DataFrame:
    return searches.groupBy("user_id", "query").agg(F.count(F.lit(1)).alias("cnt"))


def query_counts_from_user_counts(uqc: DataFrame) -> DataFrame:
    """Query counts as user-query counts summed over users."""
    return uqc.groupBy("query").agg(F.sum("cnt").alias("cnt"))


def term_occurrences(searches: DataFrame, segmented: DataFrame) -> DataFrame:
    """One row per term occurrence per search: ``user_id, term``."""
    return (searches.select("user_id", "query")
            .join(segmented.select("query", "terms"), "query")
            .select("user_id", F.explode("terms").alias("term")))


def term_user_counts(uqc: DataFrame, segmented: DataFrame) -> DataFrame:
    """Occurrences per (term, user): each (user, query) count is credited
    to every term occurrence of the query."""
    return credit_terms(uqc.join(segmented.select("query", "terms"), "query"))


def credit_terms(uqc: DataFrame) -> DataFrame:
    """``term_user_counts`` of (user, query) counts that have the query's ``terms`` beside them."""
    return (uqc.select("user_id", "cnt", F.explode("terms").alias("term"))
            .groupBy("term", "user_id").agg(F.sum("cnt").alias("cnt")))


def merge_counts(deltas: list[DataFrame], keys: list[str]) -> DataFrame:
    """Sum count tables into totals; a key missing from an input counts 0.

    Order-free, and merging an input with nothing returns it.
    """
    cols = keys + ["cnt"]
    unioned = reduce(lambda a, b: a.unionByName(b), [d.select(*cols) for d in deltas])
    return unioned.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def active_users(searches_or_uqc: DataFrame) -> DataFrame:
    return searches_or_uqc.select("user_id").distinct()


def histogram(counts: DataFrame, key: str, member: str, out: str) -> DataFrame:
    """One map per key from member to count, e.g. a user's query histogram.

    Entries are ordered by member, so equal inputs give identical maps.

    A popular key makes one large row; keep this off the main path and use
    the long (key, member, cnt) table where possible.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(member), F.col("cnt"))))
    return counts.groupBy(key).agg(F.map_from_entries(entries).alias(out))


def query_user_reach(searches: DataFrame) -> DataFrame:
    """Clicks and exact distinct users per query.

    Pre-aggregates to (query, user) first, so the distinct count is a second
    aggregation over far fewer rows, and a hot query's users are spread over
    tasks by the first aggregation.
    """
    per_user = searches.groupBy("query", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("query").agg(
        F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users"))


def as_views(qc: DataFrame, uqc: DataFrame, tuc: DataFrame) -> DataFrame:
    """The three views in one long table ``view, zkey, member, cnt``,
    keyed the way the sorted-set store lays them out."""
    return (
        qc.select(F.lit("query_counts").alias("view"), F.lit(HOT_LIST_KEY).alias("zkey"),
                  F.col("query").alias("member"), "cnt")
        .unionByName(uqc.select(F.lit("user_query_counts").alias("view"),
                                F.col("user_id").alias("zkey"),
                                F.col("query").alias("member"), "cnt"))
        .unionByName(tuc.select(F.lit("term_user_counts").alias("view"),
                                F.col("term").alias("zkey"),
                                F.col("user_id").alias("member"), "cnt"))
    )
