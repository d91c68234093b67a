"""Message topics: reading click-log envelopes and shipping lines.

A topic is read with Spark's Kafka source when the connector is on the
classpath.  The same jobs also run over a *topic dump* -- a table of records
with ``topic, partition, offset, timestamp, key, value`` -- which is how a
topic's retained history is archived and replayed.

Shipping wraps each log line in a JSON envelope ``{"message": ..., "source":
...}`` (plus the byte offset when known) and publishes it with gzip
compression, waiting for the partition leader's acknowledgement.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import strip_trailing_newlines
from searchlens.sources.tables import stream_table

RECORD_COLUMNS = ["partition", "offset", "timestamp", "value"]


def kafka_reader_options(servers: str, topic: str, starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None,
                         **extra: str) -> dict[str, str]:
    """Options for the Kafka source: one topic from a given start.  A bound
    on offsets per trigger keeps each micro-batch (which the counting job
    persists while it writes) a predictable size."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra)
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", streaming: bool = True,
               max_offsets_per_trigger: int | None = None, **extra: str) -> DataFrame:
    """Subscribe to ``topic`` on a Kafka cluster, as a stream or a batch."""
    opts = kafka_reader_options(servers, topic, starting_offsets,
                                max_offsets_per_trigger if streaming else None, **extra)
    reader = spark.readStream if streaming else spark.read
    if not streaming and "endingOffsets" not in opts:
        opts["endingOffsets"] = "latest"
    return reader.format("kafka").options(**opts).load().select(
        F.col("partition").cast("int"), "offset", F.col("timestamp").cast("timestamp_ntz"), "value")


def _start_filter(starting_offsets: str, topic: str):
    """A predicate on (partition, offset) for a start position: ``earliest``,
    ``latest`` (nothing retained is read) or Kafka's JSON form
    ``{"topic": {"0": 23, "1": -2}}`` (-2 earliest, -1 latest)."""
    if starting_offsets == "earliest":
        return F.lit(True)
    if starting_offsets == "latest":
        return F.lit(False)
    spec = json.loads(starting_offsets).get(topic, {})
    cond = F.lit(True)
    for part, off in spec.items():
        if off == -1:
            cond = cond & (F.col("partition") != int(part))
        elif off >= 0:
            cond = cond & ((F.col("partition") != int(part)) | (F.col("offset") >= off))
    return cond


def read_topic_dump(records: DataFrame, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Records of one topic from a dump table, from a start position:
    ``partition, offset, timestamp, value`` with value bytes unchanged."""
    return (records.where((F.col("topic") == topic) & _start_filter(starting_offsets, topic))
            .select(*RECORD_COLUMNS))


def payloads(records: DataFrame) -> DataFrame:
    """``partition, offset, payload``: the value decoded as UTF-8 text."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("payload"))


def to_envelopes(lines: DataFrame, source_col: str = "file_name",
                 offset_col: str | None = None) -> DataFrame:
    """Wrap lines in JSON envelopes: ``source, message, value``.

    The message is the line without trailing CR/LF; everything else (blanks,
    byte-order marks, any Unicode) is kept and escaped as JSON requires.
    """
    message = strip_trailing_newlines(F.col("line"))
    fields = [message.alias("message"), F.col(source_col).alias("source")]
    if offset_col:
        fields.append(F.col(offset_col).alias("offset"))
    return lines.select(F.col(source_col).alias("source"), message.alias("message"),
                        F.to_json(F.struct(*fields)).alias("value"))


def kafka_writer_options(servers: str, topic: str, compression: str = "gzip",
                         acks: str = "1", **extra: str) -> dict[str, str]:
    """Producer options: one topic, compressed batches, leader acknowledgement."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic,
            "kafka.compression.type": compression, "kafka.acks": acks}
    opts.update(extra)
    return opts


def write_topic(envelopes: DataFrame, servers: str, topic: str, **extra: str) -> None:
    """Publish every ``value`` as one record of ``topic``."""
    (envelopes.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka").options(**kafka_writer_options(servers, topic, **extra)).save())


# --- records kept as files, replayed as a stream ---------------------------

TOPIC_RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, "
                       "key binary, value binary")
#: Kept records are read in micro-batches of about this size, however many files hold them.  Every
#: batch has fixed costs (planning, writing state), which small files would multiply.
BATCH_BYTES = 256 * 1024 * 1024


def read_topic_files(spark: SparkSession, path: str, topic: str,
                     max_files_per_trigger: int | None = None,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Replay topic records kept as Parquet as a stream, oldest files first.

    ``path`` is a folder of files or a single file; they are read in place.  A micro-batch takes
    ``max_files_per_trigger`` files, or else about ``BATCH_BYTES``.  Its records are dealt to all
    tasks: a file written in one piece is read by one task, and opening envelopes takes far longer.
    Their number is given, as adaptive execution would else merge them by size into a few."""
    records = stream_table(spark, path, TOPIC_RECORD_SCHEMA, max_files_per_trigger,
                           None if max_files_per_trigger else BATCH_BYTES)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_topic_dump(records, topic, starting_offsets).repartition(tasks, "partition", "offset")
