"""File-based sources on folders the test writes, and connector options."""

import io
import os
import zipfile

from searchlens.operators import parse
from searchlens.sources import archives, topic


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_read_log_archives_from_a_folder(spark, tmp_path):
    root = str(tmp_path / "archive")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("2026-12-01/clicks-00.log", "a\nb\n")
    write(f"{root}/a000/batch-0000.zip", buf.getvalue())
    write(f"{root}/a000/batch-0001.zip.part", buf.getvalue()[:10])
    listing = archives.read_log_archives(spark, root)
    unpacked = archives.unpack_archives(listing)
    assert sorted(r["line"] for r in archives.archive_lines(unpacked).collect()) == ["a", "b"]
    inv = {os.path.basename(r["path"]): r["readable"]
           for r in archives.archive_inventory(unpacked).collect()}
    assert inv == {"batch-0000.zip": True, "batch-0001.zip.part": False}


def test_connector_options():
    read = topic.kafka_reader_options("broker:9092", "clicklog", "earliest")
    assert read == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "clicklog",
                    "startingOffsets": "earliest"}
    bounded = topic.kafka_reader_options("broker:9092", "clicklog", max_offsets_per_trigger=50000)
    assert bounded["maxOffsetsPerTrigger"] == "50000"
    write_opts = topic.kafka_writer_options("broker:9092", "clicklog")
    assert write_opts["kafka.compression.type"] == "gzip"
    assert write_opts["kafka.acks"] == "1"
    assert write_opts["topic"] == "clicklog"


def test_topic_dump_start_positions(spark):
    rows = [("clicklog", p, o, None, None, b"x") for p in (0, 1) for o in range(5)]
    rows.append(("other", 0, 0, None, None, b"y"))
    recs = spark.createDataFrame(rows, topic.TOPIC_RECORD_SCHEMA)
    assert topic.read_topic_dump(recs, "clicklog").count() == 10
    assert topic.read_topic_dump(recs, "clicklog", "latest").count() == 0
    picked = topic.read_topic_dump(recs, "clicklog", '{"clicklog": {"0": 3, "1": -2}}')
    assert sorted((r["partition"], r["offset"]) for r in picked.collect()) == [
        (0, 3), (0, 4), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4)]


def test_envelopes_round_trip(spark):
    from pyspark.sql import functions as F

    from searchlens.functions.text import unwrap_message

    # Made-up lines with characters a shipper must escape.
    lines = ["a\tb \"q\" \\ é 😀", "", "﻿x\r", "tail\r\n"]
    df = spark.createDataFrame([("f.log", x) for x in lines], "file_name string, line string")
    env = topic.to_envelopes(df)
    back = env.select("message", unwrap_message(F.col("value")).alias("back")).collect()
    assert all(r["message"] == r["back"] for r in back)
    assert sorted(r["message"] for r in back) == sorted(["a\tb \"q\" \\ é 😀", "", "﻿x", "tail"])


def test_count_a_log_folder_on_disk(spark, tmp_path):
    from searchlens.plans import jobs

    root = str(tmp_path / "logs")
    # Made-up log lines: two searches, one empty query, one broken line, a rotated copy.
    write(f"{root}/2026-12-01/clicks-00.log",
          "00:00:01\tu1\t[北京天气]\t1 2\tx\r\n00:00:02\tu1\t[北京天气]\t1 2\tx\r\n"
          "00:00:03\tu2\t[]\t1 2\tx\r\nbroken line\r\n".encode())
    write(f"{root}/2026-12-01/clicks-00.log.1", "00:00:01\tu9\t[北京]\t1 2\tx\n".encode())
    words = spark.createDataFrame([("北京",), ("天气",)], "word string")
    stops = spark.createDataFrame([("的",)], "word string")
    views = jobs.count_log_folder(spark, root, words, stops)
    assert sorted(tuple(r) for r in views.collect()) == sorted([
        ("query_counts", "hotwordlist", "北京天气", 2),
        ("user_query_counts", "u1", "北京天气", 2),
        ("term_user_counts", "北京", "u1", 2),
        ("term_user_counts", "天气", "u1", 2)])
