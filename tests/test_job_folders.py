"""Jobs that go on in a folder of their own, and what they send out."""

import glob
import json
import os
import uuid

from pyspark.sql import functions as F

from searchlens.plans import store, streams
from searchlens.session import local_path
from searchlens.sources import tables, topic
from searchlens.streaming import live, pipeline


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_live_counts_go_on_after_a_restart(spark, scratch):
    """Words made up for the test; the second file arrives after a stop."""
    folder = f"{scratch}/words"

    def run(words):
        spark.createDataFrame([(w,) for w in words], "word string").coalesce(1).write.mode(
            "append").parquet(folder)
        before = spark.conf.get(live.STATE_STORE)
        rows = spark.readStream.schema("word string").parquet(folder)
        live.start_live_counts(rows, ["word"], f"{scratch}/live", f"{scratch}/checkpoint",
                               board_size=1, tie="word",
                               trigger={"availableNow": True}).awaitTermination()
        assert spark.conf.get(live.STATE_STORE) == before
        return rows_of(live.live_totals(spark, f"{scratch}/live", ["word"], "word string"))

    assert run(["a", "a", "b"]) == [("a", 2), ("b", 1)]
    assert run(["b", "b", "c"]) == [("a", 2), ("b", 3), ("c", 1)]
    board = live.latest_board(spark, f"{scratch}/live", "word string")
    assert rows_of(board.select("word", "cnt")) == [("b", 3)]
    state = glob.glob(f"{local_path(scratch)}/checkpoint/state/0/*/*")
    assert any(f.endswith((".zip", ".changelog")) for f in state)


def test_stream_job_resumes_in_its_folder(spark, small_dir, scratch):
    first = rows_of(streams.topic_stream_counts(spark, small_dir, f"{scratch}/job"))
    assert first
    assert rows_of(streams.topic_stream_counts(spark, small_dir, f"{scratch}/job")) == first


def test_merging_the_same_logs_again_adds_nothing(spark, small_dir, scratch):
    first = rows_of(store.store_upsert_from_logs(spark, small_dir, f"{scratch}/store"))
    assert first
    assert rows_of(store.store_upsert_from_logs(spark, small_dir, f"{scratch}/store")) == first


def test_export_reaches_the_client(spark, small_dir, tmp_path):
    folder = str(tmp_path)

    class FileWriter:
        """Stands in for a store client: keeps what it gets in a file."""

        def __init__(self):
            self.path = os.path.join(folder, uuid.uuid4().hex)

        def apply(self, entries):
            with open(self.path, "a") as out:
                out.writelines(json.dumps(e) + "\n" for e in entries)

        def close(self):
            pass

    entries = store.sorted_set_export(spark, small_dir, FileWriter)
    sent = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as lines:
            sent += [tuple(json.loads(line)) for line in lines]
    assert sorted(sent) == rows_of(entries.select("db", "zkey", "member", F.col("score").cast("double")))


def test_live_topic_job_counts_what_the_topic_holds(spark, small_dir, scratch, monkeypatch):
    """The topic's retained records stand in for a Kafka cluster."""
    monkeypatch.setattr(topic, "read_topic",
                        lambda spark, *_, **__: streams.replay_topic(spark, small_dir))
    streams.start_topic_job(spark, "made-up:9092", "clicklog", scratch,
                            tables.lexicon(spark, small_dir), tables.stop_words(spark, small_dir),
                            trigger={"availableNow": True}).awaitTermination()
    counted = pipeline.store_as_views(pipeline.count_store(spark, f"{scratch}/store"))
    assert rows_of(counted) == rows_of(streams.topic_stream_counts(spark, small_dir))
