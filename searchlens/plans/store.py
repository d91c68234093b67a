"""Jobs over the sorted-set store: its views, its pages, merging into it.

The three report pages read the store directly:

* hot list   -- the 101 highest-scored members of db 2 ``hotwordlist``;
* persona    -- one user's 11 highest-scored queries (db 0);
* user list  -- exact pages of ten user ids (db 0 keys) in ascending order.

Here they are answered in bulk for a log of page requests, with joins
instead of one lookup per request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.requests import first_param, page_number
from searchlens.operators import rank
from searchlens.plans import logs
from searchlens.session import work_dir
from searchlens.sources import store, tables

HOT_DEPTH = 101
PERSONA_DEPTH = 11
PAGE_SIZE = 10


def store_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.store_views(tables.store_dump(spark, data_dir))


def hot_page(dump: DataFrame) -> DataFrame:
    return rank.top_k(store.hot_list(dump), HOT_DEPTH, "score", "query").select(
        F.col("pos").cast("int"), "query", "score")


def hot_queries_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_page(tables.store_dump(spark, data_dir))


def store_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    users = tables.store_dump(spark, data_dir).where(F.col("db") == 0).select(
        F.col("zkey").alias("user_id"), F.col("member").alias("query"), "score")
    return rank.top_k_per_key(users, "user_id", PERSONA_DEPTH, "score", "query").select(
        "user_id", F.col("pos").cast("int"), "query", "score")


def persona_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every persona request answered with that user's top 11 queries.

    Only the requested users' sets are ranked: the store is semi-joined to
    the distinct requested users first.
    """
    req = tables.page_requests(spark, data_dir).where(F.col("path") == "/persona.lsp").select(
        "request_id", first_param(F.col("query_string"), "key").alias("user_id"))
    req = req.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    wanted = req.select(F.col("user_id").alias("zkey")).distinct()
    sets = (tables.store_dump(spark, data_dir).where(F.col("db") == 0)
            .join(wanted, "zkey", "left_semi")
            .select(F.col("zkey").alias("user_id"), F.col("member").alias("query"), "score"))
    top = rank.top_k_per_key(sets, "user_id", PERSONA_DEPTH, "score", "query")
    return req.join(top, "user_id").select(
        "request_id", "user_id", F.col("pos").cast("int"), "query", "score")


def user_list_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user-list request answered with its exact page of ten users.

    Users are numbered once with a distributed sort; each request joins the
    users of its page.
    """
    req = tables.page_requests(spark, data_dir).where(F.col("path") == "/index.lsp").select(
        "request_id", page_number(first_param(F.col("query_string"), "pageindex")).alias("page"))
    req = req.where(F.col("page").isNotNull())
    users = (tables.store_dump(spark, data_dir).where(F.col("db") == 0)
             .select(F.col("zkey").alias("user_id")).distinct())
    numbered = rank.with_positions(spark, users, "user_id", "n", total="total")
    paged = numbered.select(
        "user_id", "total",
        (F.floor((F.col("n") - 1) / PAGE_SIZE) + 1).cast("bigint").alias("page"),
        ((F.col("n") - 1) % PAGE_SIZE + 1).cast("int").alias("pos"))
    return req.join(paged, "page").select(
        "request_id", "page", "pos", "user_id",
        (F.col("page") > 1).alias("has_prev"),
        (F.col("total") > F.col("page") * PAGE_SIZE).alias("has_next"))


def store_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.consistency(tables.store_dump(spark, data_dir))


def busiest_user(dump: DataFrame) -> DataFrame:
    """The user with the most searches, most likely a crawler: ``user_id``."""
    return dump.where("db = 0").groupBy(F.col("zkey").alias("user_id")).agg(
        F.sum("score").alias("score")).orderBy(F.desc("score"), F.desc("user_id")).limit(1).select("user_id")


def erase_users(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None,
                folder: str | None = None) -> DataFrame:
    """Take users out of the store that serves the result pages: people who ask to be
    forgotten or, if none are named, the busiest user.

    The ids are settled first and kept in ``<folder>/erased``; a rerun after a stop erases the same
    users from the same dump.  The new state is the table ``<folder>/store``."""
    folder = (folder or work_dir(spark, "erasure")).rstrip("/")
    dump = tables.store_dump(spark, data_dir)
    users = busiest_user(dump) if user_ids is None else spark.createDataFrame(
        [(u,) for u in user_ids], "user_id string")
    users.write.mode("overwrite").parquet(f"{folder}/erased")
    store.without_users(dump, spark.read.parquet(f"{folder}/erased")).write.mode(
        "overwrite").parquet(f"{folder}/store")
    return spark.read.parquet(f"{folder}/store")


def upserted_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The store dump plus the log folder's counts, merged once.

    The dump is loaded into a store folder, then the log-folder views are
    merged under an input id naming the data folder; merging the same input
    again into the same ``folder`` adds nothing.
    """
    table = store.StoreTable(spark, folder or work_dir(spark, "store"))
    table.merge(tables.store_dump(spark, data_dir), f"dump:{data_dir}")
    delta = store.to_store_layout(logs.log_folder_counts(spark, data_dir))
    return table.merge(delta, f"log_folder:{data_dir}")


def store_upsert_from_logs(spark: SparkSession, data_dir: str,
                           folder: str | None = None) -> DataFrame:
    return upserted_store(spark, data_dir, folder)


def upserted_hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_page(upserted_store(spark, data_dir))


def sorted_set_export(spark: SparkSession, data_dir: str,
                      connect: Callable[[], store.SortedSetWriter] | None = None) -> DataFrame:
    """Export the log folder's views, with absolute scores, through the store
    clients that ``connect`` makes; without it, nothing is sent.  Returns the entries."""
    entries = store.to_store_layout(logs.log_folder_counts(spark, data_dir))
    if connect:
        store.export_sorted_sets(entries, connect)
    return entries
