"""Approximate reports, persona clusters and dictionary growth over the
log folder's searches."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.requests import first_param
from searchlens.operators import (audience, clusters, counts, discovery, moments, navigation, release,
                                  sketches, timeline)
from searchlens.plans import logs, streams
from searchlens.session import materialize, work_dir
from searchlens.sources import tables

QUANTILES = [0.5, 0.9, 0.99, 0.999]
HOT_DEPTH = 101


def approx_query_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: clicks and an estimate of distinct users."""
    return sketches.approx_reach(logs.folder_searches(spark, data_dir), "query", "user_id", "users")


def approx_distinct_queries_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: clicks and an estimate of distinct queries."""
    return sketches.approx_reach(logs.folder_searches(spark, data_dir), "user_id", "query",
                                 "queries", clicks="clicks")


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(logs.folder_searches(spark, data_dir), "user_id", "users")


def approx_hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top(logs.folder_searches(spark, data_dir), "query", HOT_DEPTH).select(
        "pos", "query", "cnt")


def approx_clicks_per_query_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles(logs.query_counts(spark, data_dir), "cnt", QUANTILES)


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.with_file_event_time(logs.folder_searches(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and estimated users by day, hour of day and site, with all subtotals."""
    when = F.col("event_time")
    placed = _timed(spark, data_dir).where(when.isNotNull()).select(
        F.to_date(when).alias("day"), F.hour(when).alias("hour"),
        navigation.site_of(F.col("url")).alias("site"), "user_id").where("site <> ''")
    return audience.audience_cube(placed, ["day", "hour", "site"])


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether users come back, by the day they were first seen."""
    return audience.retention(_timed(spark, data_dir))


def persona_view_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the user of each requested persona page searched within half an hour of
    the request, to tell whether personas are opened while their users are active."""
    requests = tables.page_requests(spark, data_dir).where("path = '/persona.lsp'").select(
        "request_id", "requested_at", first_param(F.col("query_string"), "key").alias("user_id"))
    return audience.activity_around(requests.where("user_id IS NOT NULL"), _timed(spark, data_dir))


def hot_queries_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every request to the hot-query page should have shown: the queries most clicked
    on the topic until that moment."""
    requests = tables.page_requests(spark, data_dir).where("path = '/hotword.lsp'").select(
        "request_id", F.col("requested_at").alias("at"))
    clicks = materialize(streams.topic_searches(spark, data_dir).select(
        F.col("timestamp").alias("at"), F.col("query").alias("member")), "clicks")
    return requests.join(moments.top_k_at(clicks, requests, HOT_DEPTH), "at").select(
        "request_id", "pos", F.col("member").alias("query"), "cnt")


def shareable_log(spark: SparkSession, data_dir: str, secret: bytes | None = None,
                  folder: str | None = None) -> DataFrame:
    """Write a click log that can be handed to others to ``<folder>/shareable_log``.

    It holds only queries that five users or more made, and pseudonyms in place of user ids.  Releases
    made with the same ``secret`` use the same pseudonyms.  Without one, a new key is made and
    forgotten, so that nobody can match this release with another."""
    path = f"{(folder or work_dir(spark, 'release')).rstrip('/')}/shareable_log"
    release.shareable(_timed(spark, data_dir), secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)


def user_interest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into persona clusters by their search terms."""
    return clusters.cluster_users(logs.term_user_counts(spark, data_dir))


def new_word_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent Han sequences missing from the dictionary, proposed as words."""
    qc = counts.query_counts_from_user_counts(
        counts.user_query_counts(logs.folder_searches(spark, data_dir)))
    found = discovery.discover_words(spark, qc, logs.dictionary(spark, data_dir),
                                     logs.stops(spark, data_dir), work_dir(spark, "new_words"))
    return found.orderBy(F.col("clicks").desc(), F.col("word").desc())
