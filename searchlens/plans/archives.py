"""Backfill from zipped older logs, and merging them with the live folder.

The archives are unpacked once per job into a Parquet table under the
session's checkpoint folder; the line table and the list of unreadable
archives are both read from it, so no archive is decompressed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import counts, parse
from searchlens.plans import logs
from searchlens.plans.jobs import count_views_job
from searchlens.session import work_dir
from searchlens.sources import archives, tables


def scan_log_archives(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``path, member, line`` for every line of every .log member of every
    readable .zip archive.  The others are listed in ``<folder>/unreadable_archives``."""
    return archives.archive_lines(unpack_once(spark, data_dir, folder or work_dir(spark, "archives")))


def unpack_once(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Unpack all archives into ``folder``, and list there those that cannot be read."""
    archives.unpack_archives(tables.log_archives(spark, data_dir)).write.mode("overwrite").parquet(
        f"{folder}/unpacked")
    unpacked = spark.read.parquet(f"{folder}/unpacked")
    (archives.archive_inventory(unpacked).where(~F.col("readable")).select("path", "error")
     .write.mode("overwrite").parquet(f"{folder}/unreadable_archives"))
    return unpacked


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive-folder file: readable or not, .log members, lines."""
    inv = archives.archive_inventory(
        archives.unpack_archives(tables.log_archives(spark, data_dir)))
    return inv.select("path", "readable", "log_members", "lines")


def archive_backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill job: the three count views over every archived line.

    Writes the unreadable-archive list and the rejected-line quarantine next
    to the views, and returns the views as ``view, zkey, member, cnt``.
    """
    lines = archives.archive_lines(unpack_once(spark, data_dir, work_dir(spark, "archive_backfill")))
    return count_views_job(spark, lines, logs.dictionary(spark, data_dir),
                           logs.stops(spark, data_dir), "archive_backfill",
                           keep=("path", "member", "line"))


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time (user, query) totals: the log folder plus the archives."""
    folder_uqc = counts.user_query_counts(logs.folder_searches(spark, data_dir))
    archive_lines = archives.archive_lines(
        archives.unpack_archives(tables.log_archives(spark, data_dir)))
    archive_uqc = counts.user_query_counts(parse.search_records(archive_lines))
    return counts.merge_counts([folder_uqc, archive_uqc], ["user_id", "query"])


def archive_hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 101 hottest queries of the archived logs, for comparing older weeks
    with the live folder's hot list."""
    from searchlens.operators import rank

    lines = archives.archive_lines(archives.unpack_archives(tables.log_archives(spark, data_dir)))
    qc = counts.query_counts(parse.search_records(lines))
    return rank.top_k(qc, 101, "cnt", "query").select(F.col("pos").cast("int"), "query", "cnt")
