"""The main streaming job: click-log lines to restart-safe running counts.

    source (topic or log folder, as a stream)
      -> [streaming]    unwrap envelopes, parse lines, keep what the counts need
      -> foreachBatch:  quarantine rejected lines,
                        count user_query_counts, derive query_counts,
                        segment the counted queries -> term_user_counts,
                        optional extra per-batch views,
                        then commit the batch in the delta store

Each micro-batch's deltas go to the ``DeltaStore`` under the batch id, so a
batch replayed after a failure overwrites its own output, and nothing is
visible to readers until the batch's commit marker is written.  Spark's
checkpoint records which offsets every batch covers, so a replay sees the
same records.  Nothing is dropped for lateness: no watermark is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.functions.text import (json_integer_member, json_string_member,
                                       strict_json_object, unwrap_message)
from searchlens.operators import counts, parse, segment, segment_rows
from searchlens.streaming.deltas import DeltaStore
from searchlens.streaming.live import state_on_disk

COUNT_VIEWS: dict[str, list[tuple[str, str]]] = {
    "query_counts": [("query", "string")],
    "user_query_counts": [("user_id", "string"), ("query", "string")],
    "term_user_counts": [("term", "string"), ("user_id", "string")],
}

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
# Fold committed batches into a snapshot after this many batches, so readers
# scan one snapshot plus a bounded number of recent batch folders.
DEFAULT_COMPACT_EVERY = 360

ViewFn = Callable[[DataFrame], DataFrame]


def topic_lines(records: DataFrame) -> DataFrame:
    """Topic records to lines, keeping partition, offset, broker time and
    payload for the quarantine.  A record that is not a proper envelope
    gets a null line (rejected later as ``no_message``).  The line comes from a
    generator, so later steps do not unwrap it again."""
    payload = F.col("value").cast("string")
    return records.select("partition", "offset", "timestamp", payload.alias("payload"),
                          F.explode(F.array(unwrap_message(payload))).alias("line"))


def delivered_once(records: DataFrame) -> DataFrame:
    """``topic_lines``, but each line of a log file only once, however often and
    however late it was delivered again.  Adds its ``source`` and ``byte_offset`` there,
    both null if either is missing.

    On a stream, Spark keeps a digest of every line seen in its state store."""
    return deliveries(records).dropDuplicates(["delivery"]).drop("delivery")


def deliveries(records: DataFrame) -> DataFrame:
    """``topic_lines`` with ``source``, ``byte_offset`` and ``delivery``, a digest that is the same
    for a line that was delivered again.

    Envelopes with the same source file, byte position and message hold the same line.
    Records that lack one of these are all different."""
    payload = F.col("value").cast("string")
    opened = records.select("partition", "offset", "timestamp", payload.alias("payload"),
                            F.explode(F.array(strict_json_object(payload))).alias("envelope"))
    lines = opened.select(
        "partition", "offset", "timestamp", "payload",
        json_string_member(F.col("envelope"), "message").alias("line"),
        F.struct(json_string_member(F.col("envelope"), "source").alias("source"),
                 json_integer_member(F.col("envelope"), "offset").alias("offset")).alias("place"))
    known = F.col("line").isNotNull() & F.col("place.source").isNotNull() & F.col("place.offset").isNotNull()
    once = F.when(known, F.to_json(F.struct("place", "line"))).otherwise(
        F.to_json(F.struct("partition", "offset")))
    placed = F.col("place.source").isNotNull() & F.col("place.offset").isNotNull()
    return lines.select("partition", "offset", "timestamp", "payload", "line",
                        F.when(placed, F.col("place.source")).alias("source"),
                        F.when(placed, F.col("place.offset")).alias("byte_offset"),
                        F.unhex(F.sha2(once, 256)).alias("delivery"))


def parsed_once(lines: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """What counting needs of parsed lines; those with the same ``delivery``, if they have one, once.

    They are parsed first, so that Spark does not move every payload to compare digests."""
    parsed = parse.parse_lines(lines)
    if "delivery" not in lines.columns:
        return parse.for_counting(parsed, carry)
    return parse.for_counting(parsed, carry, ["delivery"]).dropDuplicates(["delivery"]).drop("delivery")


class CountBatches:
    """The ``foreachBatch`` body of the counting job, for lines from ``parsed_once``.

    ``extra_views`` maps a further summed view (declared in the store) to a
    function of the batch's ``term_user_counts``.  ``on_written`` runs after a
    batch's output is written and before its commit marker.  Every
    ``compact_every`` batches the committed batches are folded into a
    snapshot (compaction is idempotent, so a replay repeats it harmlessly).

    The batch's distinct queries are segmented, each once: by ``terms`` within their rows
    (see ``segment_rows``) or, for a dictionary that tasks cannot hold, by joins to it.
    """

    def __init__(self, spark: SparkSession, store: DeltaStore, dictionary_path: str,
                 stops_path: str, carry: tuple[str, ...],
                 extra_views: dict[str, ViewFn] | None = None,
                 on_written: Callable[[int], None] | None = None,
                 compact_every: int | None = DEFAULT_COMPACT_EVERY,
                 terms: Callable[[Column], Column] | None = None):
        self.spark = spark
        self.terms = terms
        self.compact_every = compact_every
        self.store = store
        self.dictionary_path = dictionary_path
        self.stops_path = stops_path
        self.carry = carry
        self.extra_views = extra_views or {}
        self.on_written = on_written

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            # Counting reads the batch to its end, also one that is replayed: if Spark
            # keeps state for an earlier step, it is saved only then.
            if parsed.count() and not self.store.is_committed(batch_id):
                self._count(parsed, batch_id)
        finally:
            parsed.unpersist()
        # Also after an empty or replayed batch, so that none is waited for.
        if self.compact_every and batch_id - self.store.snapshot_id() >= self.compact_every:
            self.store.compact(batch_id)

    def _count(self, parsed: DataFrame, batch_id: int) -> None:
        self.store.write_output("quarantine", batch_id, parse.rejected(parsed, self.carry))
        searches = parse.searches(parse.valid_records(parsed))
        uqc = counts.user_query_counts(searches).persist()
        segmented = self._with_terms(uqc)
        views = {
            "user_query_counts": uqc,
            "query_counts": counts.query_counts_from_user_counts(uqc),
            "term_user_counts": counts.credit_terms(segmented),
        }
        if self.extra_views:  # read again below
            views["term_user_counts"] = views["term_user_counts"].persist()
        for name, fn in self.extra_views.items():
            views[name] = fn(views["term_user_counts"])
        self.store.write_views(batch_id, views)
        if self.extra_views:
            views["term_user_counts"].unpersist()
        uqc.unpersist()
        if self.on_written is not None:
            self.on_written(batch_id)
        self.store.commit(batch_id)

    def _with_terms(self, uqc: DataFrame) -> DataFrame:
        queries = uqc.select("query").distinct()
        if self.terms:
            return uqc.join(queries.withColumn("terms", self.terms(F.col("query"))), "query")
        spark = uqc.sparkSession
        return uqc.join(segment.segment_queries(
            queries, spark.read.parquet(self.dictionary_path),
            spark.read.parquet(self.stops_path)), "query")


def prepare_dictionary(lexicon: DataFrame, stop_words: DataFrame,
                       folder: str) -> tuple[str, str]:
    """Clean the dictionary and stop words once and write them next to the
    store; batches read the written tables."""
    dict_path, stops_path = f"{folder}/_dictionary", f"{folder}/_stop_words"
    segment.clean_lexicon(lexicon).select("word").write.mode("overwrite").parquet(dict_path)
    segment.clean_stop_words(stop_words).write.mode("overwrite").parquet(stops_path)
    return dict_path, stops_path


def start_counts_stream(lines: DataFrame, store: DeltaStore, checkpoint: str,
                        lexicon: DataFrame, stop_words: DataFrame,
                        carry: tuple[str, ...], trigger: dict | None = None,
                        extra_views: dict[str, ViewFn] | None = None,
                        on_written: Callable[[int], None] | None = None,
                        query_name: str | None = None,
                        compact_every: int | None = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start the counting job over a streaming DataFrame of lines (see ``parsed_once``).

    A store belongs to one checkpoint; starting with another one fails, as
    its batch ids would be taken for batches that are already counted."""
    spark = lines.sparkSession
    store.claim(checkpoint)
    dict_path, stops_path = prepare_dictionary(lexicon, stop_words, store.root)
    words, stops = spark.read.parquet(dict_path), spark.read.parquet(stops_path)
    terms = segment_rows.row_segmenter(words, stops) if segment_rows.fits_in_tasks(words) else None
    body = CountBatches(spark, store, dict_path, stops_path, carry,
                        extra_views, on_written, compact_every, terms)
    writer = (parsed_once(lines, carry).writeStream.foreachBatch(body)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if query_name:
        writer = writer.queryName(query_name)
    with state_on_disk(spark):
        return writer.start()


def count_store(spark: SparkSession, root: str,
                extra: dict[str, list[tuple[str, str]]] | None = None) -> DeltaStore:
    views = dict(COUNT_VIEWS)
    views.update(extra or {})
    return DeltaStore(spark, root, views)


def store_as_views(store: DeltaStore) -> DataFrame:
    """Totals of the three views as one ``view, zkey, member, cnt`` table."""
    return counts.as_views(store.totals("query_counts"), store.totals("user_query_counts"),
                           store.totals("term_user_counts"))


def deltas_as_views(store: DeltaStore) -> DataFrame:
    """Committed per-batch deltas as ``batch_id, view, zkey, member, cnt``."""
    q = store.batch_deltas("query_counts").select(
        "batch_id", F.lit("query_counts").alias("view"),
        F.lit(counts.HOT_LIST_KEY).alias("zkey"), F.col("query").alias("member"), "cnt")
    u = store.batch_deltas("user_query_counts").select(
        "batch_id", F.lit("user_query_counts").alias("view"), F.col("user_id").alias("zkey"),
        F.col("query").alias("member"), "cnt")
    t = store.batch_deltas("term_user_counts").select(
        "batch_id", F.lit("term_user_counts").alias("view"), F.col("term").alias("zkey"),
        F.col("user_id").alias("member"), "cnt")
    return q.unionByName(u).unionByName(t)
