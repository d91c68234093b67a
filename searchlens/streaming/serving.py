"""Keeping the key-value store that serves the result pages up to date.

One streaming aggregation holds the score of every (database, key, member) in
Spark's state store.  It begins with the scores that the store has, read as the
stream's first batch, and each search adds one to its entries.  A batch gives the new
scores of the entries that it changed, and only those are sent to the store.

Scores are absolute.  A batch that is replayed after a stop, even between the store's
write and its own commit, computes the same scores and sets them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.operators import parse, segment, segment_rows
from searchlens.operators.counts import HOT_LIST_KEY
from searchlens.sources.store import SortedSetWriter, export_sorted_sets
from searchlens.streaming.deltas import DeltaStore
from searchlens.streaming.live import LiveSink, live_totals, start_live_totals
from searchlens.streaming.pipeline import topic_lines

ENTRY = ["db", "zkey", "member"]
STORE_SCHEMA = "db int, zkey string, member string, score double"


def store_entries(searches: DataFrame, terms: Callable) -> DataFrame:
    """The store entries that each search adds one to: ``db, zkey, member``, repeats included."""
    def entry(db: int, key, member):
        return F.struct(F.lit(db).alias("db"), key.alias("zkey"), member.alias("member"))

    user, query = F.col("user_id"), F.col("query")
    entries = F.concat(F.array(entry(0, user, query), entry(2, F.lit(HOT_LIST_KEY), query)),
                       F.transform("terms", lambda term: entry(1, term, user)))
    return searches.select("user_id", "query", terms(query).alias("terms")).select(
        F.inline(entries))


def start_store_updates(records: DataFrame, stored: DataFrame, lexicon: DataFrame,
                        stop_words: DataFrame, connect: Callable[[], SortedSetWriter] | None,
                        folder: str, checkpoint: str, trigger: dict | None = None,
                        compact_every: int | None = 360) -> StreamingQuery:
    """Follow a topic and bring the store up to date in every micro-batch.

    ``records`` is a stream of topic records, ``stored`` one of the store's scores when the job
    first starts; it has to come whole in the first batch.  ``connect`` makes a client for each
    task that writes.  What was sent is also kept in ``folder`` (see ``updated_store``)."""
    spark = records.sparkSession
    searches = parse.searches(parse.valid_records(parse.parse_lines(topic_lines(records))))
    terms = segment_rows.row_segmenter(segment.clean_lexicon(lexicon).select("word"),
                                       segment.clean_stop_words(stop_words))
    counted = store_entries(searches, terms).select(
        *ENTRY, F.lit(1.0).alias("score"), F.lit(True).alias("counted"))
    known = stored.where(F.col("db").isin(0, 1, 2)).select(*ENTRY, "score", F.lit(False).alias("counted"))
    totals = known.unionByName(counted).groupBy(*ENTRY).agg(
        F.sum("score").alias("cnt"), F.max("counted").alias("counted")).where("counted")

    def send(changed: DataFrame) -> None:
        export_sorted_sets(changed.withColumnRenamed("cnt", "score"), connect)

    sink = LiveSink(DeltaStore(spark, folder, {}), ENTRY, None, None, compact_every,
                    publish=send if connect else None)
    return start_live_totals(totals.select(*ENTRY, "cnt"), sink, checkpoint, trigger)


def start_quarantine(records: DataFrame, folder: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Set records without a usable click aside, with the reason, as Parquet in ``folder``."""
    rejected = parse.rejected(parse.parse_lines(topic_lines(records)),
                              ("partition", "offset", "payload"))
    return (rejected.writeStream.format("parquet").option("path", folder)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def updated_store(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    """The store after all that ``folder`` says was sent to it.  Scores only grow, so an
    entry's largest is its newest."""
    sent = live_totals(spark, folder, ENTRY, "db int, zkey string, member string").select(
        *ENTRY, F.col("cnt").cast("double").alias("score"))
    return stored.select(*ENTRY, "score").unionByName(sent).groupBy(*ENTRY).agg(
        F.max("score").alias("score"))
