"""A version of the click log that can leave the house: no user ids, no exact times, no rare queries."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import start_of_hour
from searchlens.operators.navigation import site_of
from searchlens.session import materialize, ship_by_value

ship_by_value(__name__)


def pseudonym(user: Column, secret: bytes) -> Column:
    """A keyed digest of each user id.

    It is made in Python, as the arguments of built-in functions show in query plans and
    event logs, and the key with them."""
    @F.pandas_udf("string")
    def digest(users: pd.Series) -> pd.Series:
        return users.map({u: hmac.new(secret, u.encode(), "sha256").hexdigest()
                          for u in users.dropna().unique()})

    return digest(user)


def shareable(timed: DataFrame, secret: bytes, least_users: int = 5) -> DataFrame:
    """The searches whose query at least ``least_users`` users made, without telling who or exactly when.

    Returns ``user, hour, query, url_rank, click_order, site``; rows without an event time are
    left out.  The rows of a partition are sorted, as their order in the log would tell more
    than the hour."""
    timed = timed.where("event_time IS NOT NULL")
    common = materialize(timed.select("query", "user_id").distinct().groupBy("query").agg(
        F.count(F.lit(1)).alias("users")).where(F.col("users") >= least_users).select("query"), "common_queries")
    return timed.join(common, "query", "left_semi").select(
        pseudonym(F.col("user_id"), secret).alias("user"), start_of_hour(F.col("event_time")).alias("hour"),
        "query", "url_rank", "click_order", site_of(F.col("url")).alias("site")).sortWithinPartitions(
        "hour", "query", "user", "url_rank", "click_order", "site")
