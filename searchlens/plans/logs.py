"""Batch jobs over the log folder: every ``.log`` file's lines to reports.

Each public function takes ``(spark, data_dir)`` -- a folder holding the
deployment's Parquet tables -- and returns a DataFrame.  Shared steps:

    click_lines -> scan (.log only) -> parse -> valid -> non-empty query
               -> searches -> user_query_counts -> the other views

Every aggregation counts map-side before its shuffle.  Term counts are
derived from the pre-aggregated ``user_query_counts`` joined to the terms of
each distinct query, so no query is segmented twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import folder_date
from searchlens.operators import counts, navigation, parse, rank, segment, timeline
from searchlens.plans.jobs import count_views_job, segment_once
from searchlens.session import materialize
from searchlens.sources import tables

PERSONA_USER = "0917264358801234"
PERSONA_DEPTH = 11
HOT_DEPTH = 101
USER_PAGE = 3
USER_PAGE_SIZE = 10
TERM_TOP_USERS = 10
#: Users that one task may sort to find a page near the top of the list.
HEAD_OF_LIST = 100_000


# --- shared building blocks -------------------------------------------------

def folder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.scan_log_folder(tables.click_lines(spark, data_dir), "*.log")


def folder_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.search_records(folder_lines(spark, data_dir))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.clean_lexicon(tables.lexicon(spark, data_dir))


def stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.clean_stop_words(tables.stop_words(spark, data_dir))


def segmented(spark: SparkSession, data_dir: str, uqc: DataFrame) -> DataFrame:
    queries = uqc.select("query").distinct()
    return segment_once(queries, dictionary(spark, data_dir), stops(spark, data_dir))


def term_counts_for(spark: SparkSession, data_dir: str, uqc: DataFrame) -> DataFrame:
    """Term counts from (user, query) counts.  The counts feed both the
    distinct queries to segment and the join, so they are written once:
    otherwise Catalyst would answer "distinct queries" with a second pass
    over the raw log."""
    uqc = materialize(uqc, "user_query_counts")
    return counts.term_user_counts(uqc, segmented(spark, data_dir, uqc))


def _uqc(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.user_query_counts(folder_searches(spark, data_dir))


# --- scan and parse ---------------------------------------------------------

def scan_log_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of ``.log`` files; rotated, partial and other files skipped."""
    return folder_lines(spark, data_dir)


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scanned line with its six typed fields or a reject reason."""
    return parse.parse_lines(folder_lines(spark, data_dir))


def valid_click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.valid_records(parse.parse_lines(folder_lines(spark, data_dir)))


def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_searches(spark, data_dir)


def rejected_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: lines that did not parse, with the reason.

    Written under the session's checkpoint folder and read back.
    """
    from searchlens.session import work_dir

    bad = parse.rejected(parse.parse_lines(folder_lines(spark, data_dir)))
    path = f"{work_dir(spark, 'quarantine')}/rejected_click_lines"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per (file, reason) and their share of the file's rows."""
    parsed = parse.parse_lines(folder_lines(spark, data_dir))
    per_reason = (parsed.groupBy("file_name", "reject_reason")
                  .agg(F.count(F.lit(1)).alias("lines")))
    from pyspark.sql import Window
    file_rows = F.sum("lines").over(Window.partitionBy("file_name"))
    return (per_reason.select("*", file_rows.alias("_rows"))
            .where(F.col("reject_reason").isNotNull())
            .select("file_name", "reject_reason", "lines",
                    (F.col("lines") / F.col("_rows")).alias("share")))


# --- the three views --------------------------------------------------------

def query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.query_counts(folder_searches(spark, data_dir))


def user_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _uqc(spark, data_dir)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.active_users(_uqc(spark, data_dir))


def query_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.query_user_reach(folder_searches(spark, data_dir))


def segment_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmented(spark, data_dir, _uqc(spark, data_dir))


def likeliest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of every distinct query, Han runs split into their likeliest words by
    the dictionary's frequencies, so one long entry cannot break up the words around it."""
    words = materialize(segment.weighted_lexicon(tables.lexicon(spark, data_dir)), "weighted_lexicon")
    return segment_once(_uqc(spark, data_dir).select("query").distinct(), words,
                        stops(spark, data_dir), segment.likeliest_runs)


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term occurrence per search.  The searches (user and query
    only) are written once, since they feed both the distinct queries to
    segment and the join."""
    s = materialize(folder_searches(spark, data_dir).select("user_id", "query"), "searches")
    return counts.term_occurrences(s, segmented(spark, data_dir, s))


def term_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts_for(spark, data_dir, _uqc(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.histogram(_uqc(spark, data_dir), "user_id", "query", "queries")


def term_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.histogram(term_user_counts(spark, data_dir), "term", "user_id", "users")


def log_folder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: write quarantine and the three views as tables, then
    return them as one ``view, zkey, member, cnt`` table."""
    return count_views_job(spark, folder_lines(spark, data_dir),
                           dictionary(spark, data_dir), stops(spark, data_dir),
                           "log_folder_counts")


# --- rankings ---------------------------------------------------------------

def hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    qc = query_counts(spark, data_dir)
    return rank.top_k(qc, HOT_DEPTH, "cnt", "query").select(
        F.col("pos").cast("int"), "query", "cnt")


def persona(spark: SparkSession, data_dir: str, user_id: str = PERSONA_USER) -> DataFrame:
    mine = _uqc(spark, data_dir).where(F.col("user_id") == F.lit(user_id))
    return rank.top_k(mine.select("query", "cnt"), PERSONA_DEPTH, "cnt", "query").select(
        F.col("pos").cast("int"), "query", "cnt")


def personas(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.top_k_per_key(_uqc(spark, data_dir), "user_id", PERSONA_DEPTH,
                              "cnt", "query").select(
        "user_id", F.col("pos").cast("int"), "query", "cnt")


def user_page(spark: SparkSession, data_dir: str, page: int = USER_PAGE,
              size: int = USER_PAGE_SIZE) -> DataFrame:
    """One page of the sorted user list.  The first pages come from the head of the
    list; for deeper ones, a distributed sort numbers all users, so no task holds those before."""
    users = active_users(spark, data_dir)
    if page * size <= HEAD_OF_LIST:
        return rank.page_of_sorted(users, "user_id", page, size)
    numbered = rank.with_positions(spark, users, "user_id", "n", total="total")
    start = (page - 1) * size
    return numbered.where(F.col("n").between(start + 1, start + size)).select(
        (F.col("n") - start).cast("int").alias("pos"), "user_id", F.lit(True).alias("has_prev"),
        (F.col("total") > start + size).alias("has_next"))


def term_top_users(spark: SparkSession, data_dir: str, k: int = TERM_TOP_USERS) -> DataFrame:
    return rank.top_k_per_key(term_user_counts(spark, data_dir), "term", k,
                              "cnt", "user_id").select(
        "term", F.col("pos").cast("int"), "user_id", "cnt")


def hot_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = term_user_counts(spark, data_dir).groupBy("term").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("users"))
    return rank.top_k(totals, HOT_DEPTH, "cnt", "term").select(
        F.col("pos").cast("int"), "term", "cnt", "users")


def user_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.top_k_per_key(term_user_counts(spark, data_dir), "user_id", PERSONA_DEPTH,
                              "cnt", "term").select(
        "user_id", F.col("pos").cast("int"), "term", "cnt")


def daily_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per query and day, the day named by the file's folder."""
    s = folder_searches(spark, data_dir).select(folder_date(F.col("file_name")).alias("day"),
                                                "query")
    return s.groupBy("day", "query").agg(F.count(F.lit(1)).alias("cnt"))


def daily_hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 101 queries of each day."""
    return rank.top_k_per_key(daily_query_counts(spark, data_dir), "day", HOT_DEPTH, "cnt", "query").select(
        "day", F.col("pos").cast("int"), "query", "cnt")


def query_rank_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (query, rank of the clicked URL) and their share of the
    query's clicks: how far down the result list users click."""
    from pyspark.sql import Window

    per_rank = (folder_searches(spark, data_dir).groupBy("query", "url_rank")
                .agg(F.count(F.lit(1)).alias("clicks")))
    total = F.sum("clicks").over(Window.partitionBy("query"))
    return per_rank.select("query", "url_rank", "clicks",
                           (F.col("clicks") / total).alias("share"))


def rising_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is newly hot: each day's 101 queries whose clicks grew most since the day before."""
    daily = materialize(daily_query_counts(spark, data_dir).where("day IS NOT NULL"), "daily_counts")
    return navigation.rising_queries(daily, HOT_DEPTH).select(
        "day", F.col("pos").cast("int"), "query", "cnt", "before", "rise")


def next_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up searches: the 11 queries that most users searched right after each query."""
    timed = timeline.with_file_event_time(folder_searches(spark, data_dir))
    return navigation.next_queries(timed, PERSONA_DEPTH).select(
        "query", F.col("pos").cast("int"), "next_query", "users")


def site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web sites the searches lead to."""
    return navigation.site_traffic(folder_searches(spark, data_dir))


# --- dictionary health ------------------------------------------------------

def clean_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary(spark, data_dir)


def out_of_vocabulary_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single Han characters segmentation fell back to, with occurrences."""
    uqc = materialize(_uqc(spark, data_dir), "user_query_counts")
    seg = segmented(spark, data_dir, uqc)
    weighted = (uqc.join(seg, "query")
                .select("user_id", "cnt", F.explode("terms").alias("term")))
    singles = weighted.where(F.col("term").rlike(segment.SINGLE_HAN))
    known = dictionary(spark, data_dir).select(F.col("word").alias("term"))
    per_user = (singles.join(known, "term", "left_anti")
                .groupBy("term", "user_id").agg(F.sum("cnt").alias("n")))
    return per_user.groupBy("term").agg(F.sum("n").alias("cnt"),
                                        F.count(F.lit(1)).alias("users"))


# --- time -------------------------------------------------------------------

def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.late_lines(folder_searches(spark, data_dir))


def hourly_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.hourly_query_counts(
        timeline.with_file_event_time(folder_searches(spark, data_dir)))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.sessionize(
        timeline.with_file_event_time(folder_searches(spark, data_dir)))
