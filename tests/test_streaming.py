"""Streaming jobs on built topic records: stream equals batch, exactly once."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from searchlens.operators import counts, parse, rank, segment
from searchlens.sources import topic
from searchlens.streaming import live, pipeline

WORDS = ["北京", "上海", "天气", "大学", "北京大学"]


def made_up_records(n=600, seed=2):
    """Topic records invented for the test: envelopes of click lines, some
    broken, some delivered twice."""
    rng = random.Random(seed)
    users = ["001", "002", "003", "", "7"]
    queries = ["北京天气", "上海天气", "北京的北京", "北京大学+NBA", "Abc", "[x]", ""]
    base = dt.datetime(2026, 12, 8)
    rows = []
    for i in range(n):
        q = rng.choice(queries)
        line = f"{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00\t{rng.choice(users)}\t[{q}]\t1 2\tx"
        kind = rng.random()
        if kind < 0.05:
            value = b"{oops"
        elif kind < 0.08:
            value = None
        elif kind < 0.1:
            value = json.dumps({"message": line.replace("\t1 2", "\tone 2")}).encode()
        else:
            value = json.dumps({"message": line, "source": "f.log", "offset": i}).encode()
        rows.append(("clicklog", i % 3, i, base + dt.timedelta(minutes=i), None, value))
    rows.append(("other-topic", 0, 0, base, None, b'{"message":"a b [c] 1 2 x"}'))
    return rows


@pytest.fixture(scope="module")
def archive(spark):
    from searchlens.session import work_dir

    folder = work_dir(spark, "stream-test")
    records = spark.createDataFrame(made_up_records(), topic.TOPIC_RECORD_SCHEMA)
    records.repartitionByRange(4, "timestamp").write.parquet(f"{folder}/archive")
    return folder, records


def batch_views(spark, records):
    lines = pipeline.topic_lines(topic.read_topic_dump(records, "clicklog"))
    uqc = counts.user_query_counts(parse.searches(parse.valid_records(parse.parse_lines(lines))))
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    stops = spark.createDataFrame([("的",)], "word string")
    seg = segment.segment_queries(uqc.select("query").distinct(), words, stops)
    return counts.as_views(counts.query_counts_from_user_counts(uqc), uqc,
                           counts.term_user_counts(uqc, seg))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_survives_a_crash_between_write_and_commit(spark, archive):
    folder, records = archive
    store = pipeline.count_store(spark, f"{folder}/store")
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    stops = spark.createDataFrame([("的",)], "word string")
    seen, crashed = [], []

    def crash(batch_id):
        seen.append(batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up crash after the write")

    def run():
        stream = topic.read_topic_files(spark, f"{folder}/archive", "clicklog", 1)
        q = pipeline.start_counts_stream(pipeline.topic_lines(stream), store,
                                         f"{folder}/checkpoint", words, stops,
                                         carry=("partition", "offset", "payload"),
                                         trigger={"availableNow": True}, on_written=crash)
        q.awaitTermination()

    with pytest.raises(Exception):
        run()
    assert store.committed_ids() == [0]
    # Readers see only committed batches while batch 1 is written but unmarked.
    partial = rows_of(pipeline.store_as_views(store))
    run()
    assert seen[:3] == [0, 1, 1]
    assert store.committed_ids() == list(range(len(store.committed_ids())))
    expected = rows_of(batch_views(spark, records))
    assert rows_of(pipeline.store_as_views(store)) == expected
    assert partial != expected

    deltas = pipeline.deltas_as_views(store)
    summed = deltas.groupBy("view", "zkey", "member").agg(F.sum("cnt").alias("cnt"))
    assert rows_of(summed) == expected

    snap = store.compact(1)
    assert rows_of(pipeline.store_as_views(store)) == expected
    assert store.compact(snap) == snap
    store.compact()
    assert rows_of(pipeline.store_as_views(store)) == expected

    bad = store.outputs("quarantine", "partition int, offset bigint, payload string, "
                        "reject_reason string").drop("batch_id")
    batch_lines = pipeline.topic_lines(topic.read_topic_dump(records, "clicklog"))
    want = parse.rejected(parse.parse_lines(batch_lines), ("partition", "offset", "payload"))
    assert rows_of(bad.select("partition", "offset", "payload", "reject_reason")) == rows_of(want)
    assert {r["reject_reason"] for r in bad.collect()} == {"no_message", "bad_int"}


def test_stream_compacts_as_it_runs(spark, archive):
    folder, records = archive
    store = pipeline.count_store(spark, f"{folder}/compacting-store")
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    stops = spark.createDataFrame([("的",)], "word string")
    stream = topic.read_topic_files(spark, f"{folder}/archive", "clicklog", 1)
    q = pipeline.start_counts_stream(pipeline.topic_lines(stream), store,
                                     f"{folder}/compacting-checkpoint", words, stops,
                                     carry=("partition", "offset", "payload"),
                                     trigger={"availableNow": True}, compact_every=2)
    q.awaitTermination()
    assert store.snapshot_id() >= 1
    assert rows_of(pipeline.store_as_views(store)) == rows_of(batch_views(spark, records))


def test_live_counts_and_board(spark, archive):
    folder, records = archive
    lines = pipeline.topic_lines(topic.read_topic_files(spark, f"{folder}/archive", "clicklog", 1))
    searches = parse.searches(parse.valid_records(parse.parse_lines(lines)))
    q = live.start_live_counts(searches, ["query"], f"{folder}/live", f"{folder}/live-checkpoint",
                               board_size=3, tie="query", trigger={"availableNow": True},
                               compact_every=2)
    q.awaitTermination()
    batch_lines = pipeline.topic_lines(topic.read_topic_dump(records, "clicklog"))
    exact = counts.query_counts(parse.searches(parse.valid_records(parse.parse_lines(batch_lines))))
    assert rows_of(live.live_totals(spark, f"{folder}/live", ["query"], "query string")) == rows_of(exact)
    board = live.latest_board(spark, f"{folder}/live", "query string").select("pos", "query", "cnt")
    assert rows_of(board) == rows_of(rank.top_k(exact, 3, "cnt", "query").select(
        F.col("pos").cast("int"), "query", "cnt"))


def start(spark, records, folder, words, on_written=None, compact_every=None):
    """Count the records of ``records`` (a folder) into the store of ``folder``."""
    store = pipeline.count_store(spark, f"{folder}/store")
    pipeline.start_counts_stream(
        pipeline.topic_lines(topic.read_topic_files(spark, records, "clicklog", 1)), store,
        f"{folder}/checkpoint", words, words.limit(0), ("partition", "offset", "payload"),
        {"availableNow": True}, on_written=on_written, compact_every=compact_every
    ).awaitTermination()
    return store


def test_a_store_takes_one_checkpoint_only(spark, archive):
    from searchlens.session import work_dir

    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    folder = work_dir(spark, "owner-test")
    store = start(spark, f"{archive[0]}/archive", folder, words)
    other = pipeline.topic_lines(topic.read_topic_files(spark, f"{archive[0]}/archive", "clicklog"))
    with pytest.raises(ValueError, match="another checkpoint"):
        pipeline.start_counts_stream(other, store, f"{folder}/new", words, words.limit(0), ())
    start(spark, f"{archive[0]}/archive", folder, words)  # its own checkpoint goes on


def test_a_first_batch_of_rejected_lines_reads_as_no_counts(spark):
    from searchlens.session import work_dir

    folder = work_dir(spark, "rejected-test")
    bad = [("clicklog", 0, i, dt.datetime(2026, 12, 8), None, b"{oops") for i in range(3)]  # made up
    spark.createDataFrame(bad, topic.TOPIC_RECORD_SCHEMA).write.parquet(f"{folder}/records")
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    store = start(spark, f"{folder}/records", folder, words, compact_every=1)
    assert store.totals("query_counts").count() == 0
    assert pipeline.store_as_views(store).count() == 0


def test_a_single_file_is_streamed_in_place(spark, small_dir):
    path = f"{small_dir}/topic_records.parquet"
    stream = topic.read_topic_files(spark, path, "clicklog")
    seen = []
    from searchlens.session import work_dir

    stream.writeStream.foreachBatch(lambda df, i: seen.append(df.count())).option(
        "checkpointLocation", work_dir(spark, "in-place")).trigger(availableNow=True).start(
    ).awaitTermination()
    assert sum(seen) == spark.read.parquet(path).where("topic = 'clicklog'").count() > 0


def test_small_files_share_a_batch(spark, archive, scratch):
    """The number of batches follows the size of the records, not the number of their files."""
    from searchlens.plans import serving, streams

    _, records = archive
    records.repartition(7).write.parquet(f"{scratch}/topic_records.parquet")
    for name, stream in {"replayed": streams.replay_topic(spark, scratch),
                         "followed": serving.follow_topic(spark, scratch, "clicklog", "earliest", None)}.items():
        seen = []
        stream.writeStream.foreachBatch(lambda df, i: seen.append(df.count())).option(
            "checkpointLocation", f"{scratch}/{name}").trigger(availableNow=True).start().awaitTermination()
        assert seen == [records.where("topic = 'clicklog'").count()]


def test_envelopes_are_parsed_once(spark, archive):
    _, records = archive
    parsed = parse.parse_lines(pipeline.topic_lines(topic.read_topic_dump(records, "clicklog")))
    plan = parsed.select("line", "query", "reject_reason")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def test_batches_keep_only_rejected_payloads(spark, archive):
    _, records = archive
    parsed = parse.parse_lines(pipeline.topic_lines(topic.read_topic_dump(records, "clicklog")))
    carry = ("partition", "offset", "payload")
    kept = parse.for_counting(parsed, carry)
    assert kept.columns == [*carry, "reject_reason", "user_id", "query"]
    assert kept.where("reject_reason IS NULL AND payload IS NOT NULL").count() == 0
    assert rows_of(parse.rejected(kept, carry).where("payload IS NOT NULL")) == rows_of(
        parse.rejected(parsed, carry).where("payload IS NOT NULL"))


def test_compacted_totals_are_read_without_summing_again(spark, scratch):
    store = pipeline.count_store(spark, scratch)
    for batch_id in (0, 1):  # counts made up for the test
        store.write_views(batch_id, {"query_counts": spark.createDataFrame([("a", 2), ("b", 1)], "query string, cnt long")})
        store.commit(batch_id)
    store.compact()
    totals = store.totals("query_counts")
    assert rows_of(totals) == [("a", 4), ("b", 2)]
    assert "Aggregate" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_board_keeps_the_newest_counts_without_a_join(spark):
    """Counts made up for the test: a and b were on the board, a fell behind and b grew."""
    def table(*rows):
        return spark.createDataFrame(rows, "query string, cnt bigint")

    board = live.next_board(table(("b", 9), ("c", 7), ("d", 8), ("e", 1)), table(("a", 6), ("b", 5), ("c", 4)),
                            ["query"], 3, "query")
    assert rows_of(board) == [(1, "b", 9), (2, "d", 8), (3, "c", 7)]
    assert "Join" not in board._jdf.queryExecution().optimizedPlan().toString()
    kept = live.next_board(table(("b", 6)), table(("a", 6), ("b", 5), ("c", 4)), ["query"], 2, "query")
    assert rows_of(kept) == [(1, "b", 6), (2, "a", 6)]


def test_batches_save_only_what_changed_in_the_state(spark, archive, scratch):
    import glob

    from searchlens.session import local_path

    lines = pipeline.topic_lines(topic.read_topic_files(spark, f"{archive[0]}/archive", "clicklog", 1))
    live.start_live_counts(parse.search_records(lines), ["query"], f"{scratch}/live", f"{scratch}/checkpoint",
                           trigger={"availableNow": True}).awaitTermination()
    state = glob.glob(f"{local_path(scratch)}/checkpoint/state/0/*/*")
    assert len([f for f in state if f.endswith(".changelog")]) >= 8
    assert spark.conf.get(live.CHANGELOG, None) is None


def test_records_of_one_file_are_shared_by_all_tasks(spark, archive, scratch):
    """A file written in one piece is read by one task, which must not open all envelopes."""
    _, records = archive
    records.coalesce(1).write.parquet(f"{scratch}/records")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    seen = []
    try:
        topic.read_topic_files(spark, f"{scratch}/records", "clicklog").writeStream.foreachBatch(
            lambda df, i: seen.append(df.select(F.spark_partition_id()).distinct().count())).option(
            "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(seen) == 1 and seen[0] >= 4


def test_further_views_are_summed_from_term_counts(spark, archive, scratch):
    store = pipeline.count_store(spark, f"{scratch}/store", {"term_counts": [("term", "string")]})
    words, repeated = spark.createDataFrame([(w,) for w in WORDS], "word string"), []

    def totals(terms):
        repeated.append(terms.groupBy("term", "user_id").count().where("count > 1").count())
        return terms.groupBy("term").agg(F.sum("cnt").alias("cnt"))

    pipeline.start_counts_stream(
        pipeline.topic_lines(topic.read_topic_files(spark, f"{archive[0]}/archive", "clicklog")), store,
        f"{scratch}/checkpoint", words, words.limit(0), ("partition",), {"availableNow": True},
        extra_views={"term_counts": totals}).awaitTermination()
    assert repeated == [0]
    assert rows_of(store.totals("term_counts")) == rows_of(
        store.totals("term_user_counts").groupBy("term").agg(F.sum("cnt"))) != []


def test_adaptive_execution_leaves_kept_records_with_all_tasks(spark, archive, scratch):
    tasks = []

    def look(batch, _):
        tasks.append(batch.select(F.spark_partition_id().alias("task")).distinct().count())

    (topic.read_topic_files(spark, f"{archive[0]}/archive", "clicklog").writeStream.foreachBatch(look)
     .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
