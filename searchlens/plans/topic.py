"""Batch jobs over the click-log topic and the shipping side.

The topic's retained records come from a dump table (``topic_records``); the
streaming jobs in ``searchlens.streaming`` read the same records as a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import (
    folder_date,
    json_integer_member,
    json_string_member,
    strict_json_object,
    strip_trailing_newlines,
    unwrap_message,
)
from searchlens.operators import parse
from searchlens.plans import logs
from searchlens.session import materialize, work_dir
from searchlens.sources import tables, topic

TOPIC = "clicklog"
# First folder date whose files the shipper sends to the topic.
SHIPPING_START = dt.date(2026, 12, 8)


def read_topic(spark: SparkSession, data_dir: str, name: str = TOPIC,
               starting_offsets: str = "earliest") -> DataFrame:
    return topic.read_topic_dump(tables.topic_records(spark, data_dir), name, starting_offsets)


def topic_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.payloads(read_topic(spark, data_dir))


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = topic_payloads(spark, data_dir)
    return p.select("partition", "offset", unwrap_message(F.col("payload")).alias("line"))


def envelope_reasons(records: DataFrame) -> DataFrame:
    """Every record with its payload, unwrapped line and parse result."""
    p = topic.payloads(records).select(
        "partition", "offset", "payload", unwrap_message(F.col("payload")).alias("line"))
    return parse.parse_lines(p)


def rejected_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: records that yield no usable click record, with the
    reason (``no_message`` when no line could be unwrapped)."""
    bad = (envelope_reasons(read_topic(spark, data_dir))
           .where(F.col("reject_reason").isNotNull())
           .select("partition", "offset", "payload", "reject_reason"))
    path = f"{work_dir(spark, 'quarantine')}/rejected_envelopes"
    bad.write.parquet(path)
    return spark.read.parquet(path)


def _envelope_members(records: DataFrame, members: dict, keep: tuple = ()) -> DataFrame:
    """Members of each record's strict JSON envelope, parsed once per record
    (a generator keeps Catalyst from copying the parse into filters)."""
    obj = strict_json_object(F.col("value").cast("string"))
    fields = [fn(F.col("_obj"), name).alias(alias) for alias, (fn, name) in members.items()]
    return (records.select(*keep, F.explode(F.array(obj)).alias("_obj"))
            .select(*keep, *fields))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines (source, byte offset) that reached the topic twice or more."""
    keyed = _envelope_members(read_topic(spark, data_dir),
                              {"source": (json_string_member, "source"),
                               "file_offset": (json_integer_member, "offset")},
                              keep=("timestamp",))
    return (keyed.where(F.col("source").isNotNull() & F.col("file_offset").isNotNull())
            .groupBy("source", "file_offset")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") >= 2))


def delivery_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    """How often each (source, message) pair is ``in_files`` and ``in_topic``.

    Both sides are tagged and summed in one aggregation -- no join."""
    file_side = files.select(F.col("file_name").alias("source"),
                             strip_trailing_newlines(F.col("line")).alias("message"),
                             F.lit(1).alias("f"), F.lit(0).alias("t"))
    topic_side = _envelope_members(records,
                                   {"source": (json_string_member, "source"),
                                    "message": (json_string_member, "message")}).select(
        "source", "message", F.lit(0).alias("f"), F.lit(1).alias("t"),
    ).where(F.col("source").isNotNull() & F.col("message").isNotNull())
    return file_side.unionByName(topic_side).groupBy("source", "message").agg(
        F.sum("f").cast("bigint").alias("in_files"), F.sum("t").cast("bigint").alias("in_topic"))


def delivery_reconciliation(spark: SparkSession, data_dir: str,
                            since: dt.date = SHIPPING_START) -> DataFrame:
    """(source, message) pairs written and delivered a different number of times."""
    files = logs.folder_lines(spark, data_dir).where(folder_date(F.col("file_name")) >= F.lit(since))
    sums = delivery_counts(files, read_topic(spark, data_dir))
    return sums.where(F.col("in_files") != F.col("in_topic"))


def log_shipping_envelopes(spark: SparkSession, data_dir: str, servers: str | None = None,
                           name: str = TOPIC) -> DataFrame:
    """Every .log line wrapped in a JSON envelope naming its source file.  Given
    Kafka ``servers``, also publishes each as a record of the topic ``name``."""
    envelopes = topic.to_envelopes(logs.folder_lines(spark, data_dir))
    if servers:
        topic.write_topic(envelopes, servers, name)
    return envelopes


def resume_log_shipping(spark: SparkSession, data_dir: str, servers: str | None = None,
                        name: str = TOPIC) -> DataFrame:
    """Publish every line of the log folder that the topic does not hold yet.

    It does not matter where earlier shipping stopped or lost lines: a line is published as many
    times as the files have it more often than the topic, so a second run publishes
    nothing.  What is missing is written as a table first and then sent, if Kafka ``servers`` are given.
    Returns ``source, message, value``, one row for each record published."""
    held = (topic.read_topic(spark, servers, name, streaming=False) if servers
            else read_topic(spark, data_dir, name))
    missing = delivery_counts(logs.folder_lines(spark, data_dir), held).where("in_files > in_topic")
    again = missing.select(F.col("source").alias("file_name"), F.col("message").alias("line"),
                           F.explode(F.sequence(F.lit(1), F.col("in_files") - F.col("in_topic"))))
    envelopes = materialize(topic.to_envelopes(again), "shipped")
    if servers:
        topic.write_topic(envelopes, servers, name)
    return envelopes
