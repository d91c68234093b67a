"""Jobs that follow the click-log topic for good: the live store behind the
result pages, and counts that begin with the logs from before the topic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import folder_date
from searchlens.operators import parse, timeline
from searchlens.plans import jobs, logs
from searchlens.plans.archives import unpack_once
from searchlens.plans.topic import SHIPPING_START, TOPIC
from searchlens.session import work_dir
from searchlens.sources import archives, store, tables, topic
from searchlens.streaming import pipeline, serving
from searchlens.streaming.live import state_on_disk

BACKFILL = {"availableNow": True}
#: Files that a micro-batch of landed clicks writes for a day, at most.
FILES_PER_DAY = 8


def follow_topic(spark: SparkSession, data_dir: str, name: str, starting_offsets: str,
                 servers: str | None) -> DataFrame:
    """A topic's records as a stream: from Kafka ``servers``, or else the kept ones."""
    if servers:
        return topic.read_topic(spark, servers, name, starting_offsets)
    return topic.read_topic_files(spark, tables.table_path(data_dir, "topic_records"), name,
                                  starting_offsets=starting_offsets)


def live_store_update(spark: SparkSession, data_dir: str, name: str = TOPIC,
                      starting_offsets: str = "earliest",
                      connect: Callable[[], store.SortedSetWriter] | None = None,
                      folder: str | None = None, checkpoint: str | None = None,
                      servers: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Main live job: bring the store that serves the result pages up to date with
    every search on the topic.

    Each micro-batch sends the new scores of the entries it changed through the clients
    that ``connect`` makes.  Unusable records go to ``<folder>/quarantine`` with the reason.  By
    default, the job ends when it has read what the topic holds, and goes on from there when it
    is run again with the same ``folder`` and ``checkpoint``.  Returns the store as it is then:
    ``db, zkey, member, score``."""
    folder = (folder or work_dir(spark, "live_store")).rstrip("/")
    checkpoint = checkpoint or f"{folder}/checkpoint"
    trigger = trigger or BACKFILL
    records = follow_topic(spark, data_dir, name, starting_offsets, servers)
    stored = tables.stream_table(spark, tables.table_path(data_dir, "store_dump"), serving.STORE_SCHEMA)
    updates = serving.start_store_updates(
        records, stored, tables.lexicon(spark, data_dir), tables.stop_words(spark, data_dir),
        connect, f"{folder}/sent", f"{checkpoint}/store", trigger)
    rejects = serving.start_quarantine(records, f"{folder}/quarantine", f"{checkpoint}/quarantine", trigger)
    for query in (updates, rejects):
        query.awaitTermination()
    return serving.updated_store(spark, tables.store_dump(spark, data_dir), f"{folder}/sent")


def write_history(spark: SparkSession, data_dir: str, folder: str, cutover: dt.date) -> dict[str, DataFrame]:
    """Count the archived logs and the log folder's files from before ``cutover``."""
    archived = archives.archive_lines(unpack_once(spark, data_dir, folder)).select(
        F.concat_ws("/", "path", "member").alias("file_name"), "line")
    older = logs.folder_lines(spark, data_dir).where(folder_date(F.col("file_name")) < F.lit(cutover))
    paths = jobs.write_count_views(spark, archived.unionByName(older), logs.dictionary(spark, data_dir),
                                   logs.stops(spark, data_dir), folder)
    return {view: spark.read.parquet(paths[view]) for view in pipeline.COUNT_VIEWS}


def history_then_live(spark: SparkSession, data_dir: str, folder: str | None = None,
                      cutover: dt.date = SHIPPING_START, name: str = TOPIC,
                      starting_offsets: str = "earliest", servers: str | None = None,
                      trigger: dict | None = None,
                      on_written: Callable[[int], None] | None = None) -> DataFrame:
    """Running counts that cover every logged line once: first the history, then the topic.

    The history (archives, and log files from before ``cutover``, when shipping to the topic
    began) is counted once, and its counts are the base of the store in ``<folder>/store``.
    The topic then adds to it; a line that was delivered again does not count again.  Archives that
    cannot be read are listed in ``<folder>/history/unreadable_archives``, rejected lines in
    ``<folder>/history/quarantine`` and ``<folder>/store/quarantine``.  Run again with
    the same ``folder``, the job goes on where it ended.  Returns ``view, zkey, member, cnt``."""
    folder = (folder or work_dir(spark, "history_then_live")).rstrip("/")
    counted = pipeline.count_store(spark, f"{folder}/store")
    if not counted.has_base():
        counted.write_base(write_history(spark, data_dir, f"{folder}/history", cutover))
    lines = pipeline.deliveries(follow_topic(spark, data_dir, name, starting_offsets, servers))
    pipeline.start_counts_stream(
        lines, counted, f"{folder}/checkpoint", tables.lexicon(spark, data_dir),
        tables.stop_words(spark, data_dir), ("partition", "offset", "payload"), trigger or BACKFILL,
        on_written=on_written).awaitTermination()
    counted.compact()  # the views as tables: <folder>/store/_snapshots/upto=<batch>/view=<name>
    return pipeline.store_as_views(counted)


CLICK_SCHEMA = ("source string, byte_offset bigint, event_time timestamp_ntz, user_id string, query string, "
                "url_rank int, click_order int, url string")


def land_clicks(spark: SparkSession, data_dir: str, folder: str | None = None, name: str = TOPIC,
                starting_offsets: str = "earliest", servers: str | None = None,
                trigger: dict | None = None) -> DataFrame:
    """Keep every logged click once in a lasting table, before the topic forgets it.

    The table ``<folder>/clicks`` is divided by event day.  A line that was delivered again, however
    late, adds nothing; equal lines at different places of a file all stay.  Rejected lines go to
    ``<folder>/quarantine`` with their reason.  Run again with the same ``folder``, the job goes on where
    it ended."""
    folder, trigger = (folder or work_dir(spark, "landing")).rstrip("/"), trigger or BACKFILL
    records = follow_topic(spark, data_dir, name, starting_offsets, servers)
    clicks = parse.valid_records(parse.parse_lines(pipeline.delivered_once(records)))
    timed = timeline.with_file_event_time(clicks.withColumn("file_name", F.col("source"))).select(
        "source", "byte_offset", "event_time", "user_id", "query", "url_rank", "click_order", "url",
        F.to_date("event_time").alias("event_day"))
    # Else every task would write a small file for every day.
    share = F.pmod(F.xxhash64("source", "byte_offset", "user_id", "query", "url"), F.lit(FILES_PER_DAY))
    writer = (timed.repartition("event_day", share).writeStream.format("parquet").partitionBy("event_day").option("path", f"{folder}/clicks")
              .option("checkpointLocation", f"{folder}/checkpoint/clicks").trigger(**trigger))
    with state_on_disk(spark):
        landed = writer.start()
    rejects = serving.start_quarantine(records, f"{folder}/quarantine", f"{folder}/checkpoint/quarantine", trigger)
    for query in (landed, rejects):
        query.awaitTermination()
    return spark.read.schema(f"{CLICK_SCHEMA}, event_day date").parquet(f"{folder}/clicks").drop("event_day")
