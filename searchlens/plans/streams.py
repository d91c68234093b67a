"""Streaming jobs over the click-log topic, run to completion.

Each function replays the topic's retained records, read in place, through a
streaming job in micro-batches of limited size, waits until everything available
is processed, and returns what a reader of the job's output sees.  In
production the same jobs read Kafka with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.functions.text import latest_time_at_or_before, start_of_hour
from searchlens.operators import counts, parse, rank, sketches
from searchlens.plans.topic import TOPIC
from searchlens.session import work_dir
from searchlens.sources import tables, topic
from searchlens.streaming import live, pipeline, serving, sessions
from searchlens.streaming.deltas import DeltaStore

BACKFILL = {"availableNow": True}
QUARANTINE_SCHEMA = "partition int, offset bigint, payload string, reject_reason string"
HOT_DEPTH = 101


def replay_topic(spark: SparkSession, data_dir: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """The retained records as a stream; a restart with the same checkpoint
    skips the files already processed."""
    return topic.read_topic_files(spark, tables.table_path(data_dir, "topic_records"), TOPIC,
                                  files_per_trigger)


def _term_totals(term_user_counts: DataFrame) -> DataFrame:
    return term_user_counts.groupBy("term").agg(F.sum("cnt").alias("cnt"))


TERM_COUNTS = {"term_counts": [("term", "string")]}


def run_topic_counts(spark: SparkSession, data_dir: str, fail_once_after: int | None = None,
                     files_per_trigger: int | None = None,
                     count_terms: bool = False, folder: str | None = None) -> DeltaStore:
    """Run the counting job over the whole topic; returns its delta store.

    ``count_terms`` keeps a fourth view, ``term_counts``.  With
    ``fail_once_after`` the first run stops with an error after that batch's
    output is written but before its commit, and the job is started again
    from the same checkpoint, as an operator would after a crash.  Store and
    checkpoint are kept in ``folder``; a later run with the same one goes on where
    this one ended.
    """
    folder = folder or work_dir(spark, "topic_counts")
    store = pipeline.count_store(spark, f"{folder}/store", TERM_COUNTS)
    checkpoint = f"{folder}/checkpoint"
    failed = []

    def crash_once(batch_id: int) -> None:
        if fail_once_after is not None and batch_id == fail_once_after and not failed:
            failed.append(batch_id)
            raise RuntimeError(f"stopped after writing batch {batch_id}")

    def start() -> None:
        lines = pipeline.topic_lines(replay_topic(spark, data_dir, files_per_trigger))
        q = pipeline.start_counts_stream(
            lines, store, checkpoint, tables.lexicon(spark, data_dir),
            tables.stop_words(spark, data_dir), carry=("partition", "offset", "payload"),
            trigger=BACKFILL,
            extra_views={"term_counts": _term_totals} if count_terms else None,
            on_written=crash_once)
        q.awaitTermination()

    try:
        start()
    except Exception:
        if not failed:
            raise
        start()
    return store


def start_topic_job(spark: SparkSession, servers: str, name: str, folder: str,
                    lexicon: DataFrame, stop_words: DataFrame, starting_offsets: str = "earliest",
                    max_offsets_per_trigger: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Count a live Kafka topic until stopped.

    The views are in ``<folder>/store`` (read them with ``pipeline.count_store`` and
    ``pipeline.store_as_views``), the progress in ``<folder>/checkpoint``; started
    again with the same folder, the job goes on where it ended."""
    records = topic.read_topic(spark, servers, name, starting_offsets,
                               max_offsets_per_trigger=max_offsets_per_trigger)
    return pipeline.start_counts_stream(
        pipeline.topic_lines(records), pipeline.count_store(spark, f"{folder}/store"),
        f"{folder}/checkpoint", lexicon, stop_words, carry=("partition", "offset", "payload"),
        trigger=trigger)


def topic_stream_counts(spark: SparkSession, data_dir: str,
                        folder: str | None = None) -> DataFrame:
    return pipeline.store_as_views(run_topic_counts(spark, data_dir, folder=folder))


def stream_batch_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.deltas_as_views(run_topic_counts(spark, data_dir))


def committed_counts_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over committed batches only, read from the per-batch store."""
    store = run_topic_counts(spark, data_dir)
    return pipeline.store_as_views(store)


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every committed batch into a snapshot, then read totals."""
    store = run_topic_counts(spark, data_dir)
    store.compact()
    return pipeline.store_as_views(store)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals after a crash between the first batch's write and its commit."""
    return pipeline.store_as_views(run_topic_counts(spark, data_dir, fail_once_after=0))


def stream_term_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_topic_counts(spark, data_dir).totals("term_user_counts")


def stream_hot_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = run_topic_counts(spark, data_dir, count_terms=True).totals("term_counts")
    return rank.top_k(totals, HOT_DEPTH, "cnt", "term").select(
        F.col("pos").cast("int"), "term", "cnt")


def stream_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Records without a usable click, with the reason, set aside as they arrive.

    Run again with the same ``folder``, the job goes on where it ended."""
    folder = folder or work_dir(spark, "stream_quarantine")
    serving.start_quarantine(replay_topic(spark, data_dir), f"{folder}/quarantine", f"{folder}/checkpoint",
                             BACKFILL).awaitTermination()
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")


# --- live counts in Spark's state store -------------------------------------

def _live_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = pipeline.topic_lines(replay_topic(spark, data_dir))
    return parse.searches(parse.valid_records(parse.parse_lines(lines)))


def _live_timed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live_searches(spark, data_dir).withColumn(
        "event_time", latest_time_at_or_before(F.col("timestamp"), F.col("time")))


def _run_live(spark: SparkSession, data_dir: str, keys: list[str], job: str,
              board: int | None = None, tie: str | None = None,
              folder: str | None = None) -> str:
    folder = folder or work_dir(spark, job)
    q = live.start_live_counts(_live_searches(spark, data_dir), keys,
                               f"{folder}/live", f"{folder}/checkpoint",
                               board_size=board, tie=tie, trigger=BACKFILL)
    q.awaitTermination()
    return f"{folder}/live"


def stream_query_counts(spark: SparkSession, data_dir: str,
                        folder: str | None = None) -> DataFrame:
    root = _run_live(spark, data_dir, ["query"], "stream_query_counts", folder=folder)
    return live.live_totals(spark, root, ["query"], "query string")


def stream_user_query_counts(spark: SparkSession, data_dir: str,
                             folder: str | None = None) -> DataFrame:
    root = _run_live(spark, data_dir, ["user_id", "query"], "stream_user_query_counts",
                     folder=folder)
    return live.live_totals(spark, root, ["user_id", "query"], "user_id string, query string")


def stream_hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_live(spark, data_dir, ["query"], "stream_hot_queries", HOT_DEPTH, "query")
    return live.latest_board(spark, root, "query string").select("pos", "query", "cnt")


def stream_hourly_query_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Searches per hour in which they happened, however late their records come."""
    folder = folder or work_dir(spark, "stream_hourly_query_counts")
    hourly = _live_timed_searches(spark, data_dir).where("event_time IS NOT NULL").select(
        start_of_hour(F.col("event_time")).alias("hour"), "query")
    live.start_live_counts(hourly, ["hour", "query"], f"{folder}/live", f"{folder}/checkpoint",
                           trigger=BACKFILL).awaitTermination()
    return live.live_totals(spark, f"{folder}/live", ["hour", "query"], "hour timestamp_ntz, query string")


def stream_approx_distinct_users(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A live estimate of how many users search.

    The state is one sketch of fixed size, however many users and batches come."""
    folder = folder or work_dir(spark, "stream_approx_distinct_users")
    # The count comes first, so that the largest value is the newest.
    newest = _live_searches(spark, data_dir).agg(F.struct(
        F.count(F.lit(1)).alias("searches"), sketches.distinct_estimate(
            "user_id", sketches.HLL_LG_K_GLOBAL).alias("users")).alias("cnt"))
    sink = live.LiveSink(DeltaStore(spark, f"{folder}/live", {}), [], None, None)
    live.start_live_totals(newest, sink, f"{folder}/checkpoint", BACKFILL).awaitTermination()
    totals = live.live_totals(spark, f"{folder}/live", [], "", "struct<searches: bigint, users: double>")
    return totals.agg(F.coalesce(F.max("cnt.users"), F.lit(0.0)).alias("users"))


def stream_user_sessions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Live sessions of every user, split by more than 30 minutes of silence.

    A click that comes late lengthens, starts or joins sessions.  Run again with the same
    ``folder``, the job goes on where it ended."""
    folder = folder or work_dir(spark, "stream_user_sessions")
    sessions.start_user_sessions(_live_timed_searches(spark, data_dir), f"{folder}/sessions",
                                 f"{folder}/checkpoint", trigger=BACKFILL).awaitTermination()
    return sessions.user_sessions(spark, f"{folder}/sessions")


def topic_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searches among the topic's kept records."""
    lines = pipeline.topic_lines(topic.read_topic_dump(tables.topic_records(spark, data_dir), TOPIC))
    return parse.searches(parse.valid_records(parse.parse_lines(lines)))


def topic_user_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch equivalent of the stream's (user, query) counts, for checks."""
    return counts.user_query_counts(topic_searches(spark, data_dir))
