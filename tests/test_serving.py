"""The live store and the counts that begin with history, through stops and restarts."""

import datetime as dt
import glob
import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from searchlens.functions.text import folder_date
from searchlens.operators import counts, parse
from searchlens.plans import archives, logs, serving, streams
from searchlens.plans import store as store_jobs
from searchlens.session import local_path
from searchlens.sources import store, tables, topic
from searchlens.streaming import live, pipeline


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_topic(spark, data_root):
    """The smallest tables, with the topic's records in several files, so that a run has
    several batches."""
    from searchlens.session import work_dir

    source, folder = os.path.join(data_root, "sf0.001"), work_dir(spark, "tables")
    for name in ("store_dump", "lexicon", "stop_words", "log_archives", "click_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{source}/topic_records.parquet").repartitionByRange(5, "timestamp").write.parquet(
        f"{folder}/topic_records.parquet")
    return folder


def file_client(path, crash=None):
    """A stand-in for a store client: keeps what it is sent, in order, in files."""
    class Client:
        def apply(self, entries):
            with open(os.path.join(path, uuid.uuid4().hex), "w") as out:
                json.dump(entries, out)
            if crash and os.path.exists(crash):
                os.remove(crash)
                raise RuntimeError("made-up crash after the store took a chunk")

        def close(self):
            pass
    return Client


def served(path, base):
    """What the store holds: the scores last set."""
    held = {(r.db, r.zkey, r.member): r.score for r in base.collect()}
    for file in sorted(glob.glob(f"{path}/*"), key=os.path.getmtime):
        with open(file) as sent:
            held.update({(db, key, member): score for db, key, member, score in json.load(sent)})
    return sorted((*entry, score) for entry, score in held.items())


def expected_store(spark, folder):
    """The dump plus the topic's counts, merged as tables."""
    views = pipeline.store_as_views(streams.run_topic_counts(spark, folder))
    return rows_of(store.merge_scores(tables.store_dump(spark, folder), store.to_store_layout(views)))


def test_the_store_is_right_after_a_crash_within_a_batch(spark, split_topic, scratch, tmp_path):
    path, crash = tmp_path / "sent", tmp_path / "crash"
    path.mkdir()
    run = dict(connect=file_client(str(path), str(crash)), folder=f"{scratch}/live")
    crash.touch()
    with pytest.raises(Exception, match="made-up crash"):
        serving.live_store_update(spark, split_topic, **run)
    assert os.listdir(path) and not crash.exists()
    expected = expected_store(spark, split_topic)
    result = serving.live_store_update(spark, split_topic, **run)
    assert rows_of(result) == expected
    base = tables.store_dump(spark, split_topic)
    assert served(path, base) == expected
    sent = len(os.listdir(path))
    assert rows_of(serving.live_store_update(spark, split_topic, **run)) == expected
    assert len(os.listdir(path)) == sent  # nothing new, nothing sent
    bad = spark.read.parquet(f"{scratch}/live/quarantine").select("partition", "offset", "reject_reason")
    lines = pipeline.topic_lines(topic.read_topic_dump(tables.topic_records(spark, split_topic), "clicklog"))
    assert rows_of(bad) == rows_of(parse.rejected(parse.parse_lines(lines), ("partition", "offset")))


def plain_history_then_live(spark, folder, cutover):
    """The same counts by batch: every line in one table, deliveries counted once."""
    unpacked = archives.scan_log_archives(spark, folder).select("line")
    older = logs.folder_lines(spark, folder).where(folder_date(F.col("file_name")) < F.lit(cutover))
    once, seen = [], set()
    for r in topic.read_topic_dump(tables.topic_records(spark, folder), "clicklog").collect():
        try:
            found = json.loads((r.value or b"").decode(), object_pairs_hook=tuple)
        except ValueError:
            continue
        body = dict(found) if isinstance(found, tuple) else {}
        if not isinstance(body.get("message"), str) or len(body) < len(found):
            continue
        place = body.get("source"), body.get("offset"), body["message"]
        if isinstance(place[0], str) and type(place[1]) is int:
            if place in seen:
                continue
            seen.add(place)
        once.append((body["message"],))
    lines = unpacked.union(older.select("line")).union(spark.createDataFrame(once, "line string"))
    uqc = counts.user_query_counts(parse.search_records(lines))
    terms = logs.segmented(spark, folder, uqc)
    return rows_of(counts.as_views(counts.query_counts_from_user_counts(uqc), uqc,
                                   counts.term_user_counts(uqc, terms)))


def test_clicks_land_once(spark, split_topic, scratch):
    found = rows_of(serving.land_clicks(spark, split_topic, scratch).na.fill("-").select(
        "source", "user_id", "query", "url_rank", "click_order", "url"))
    opened = pipeline.delivered_once(topic.read_topic_dump(tables.topic_records(spark, split_topic), "clicklog"))
    once = parse.valid_records(parse.parse_lines(opened)).na.fill("-")
    assert found == rows_of(once.select("source", "user_id", "query", "url_rank", "click_order", "url")) != []
    table = spark.read.parquet(f"{scratch}/clicks")
    assert table.where("event_day <> to_date(event_time)").count() == 0
    places = table.where("source IS NOT NULL").select("source", "byte_offset", "user_id", "query", "url", "event_time")
    assert places.count() == places.distinct().count()
    assert serving.land_clicks(spark, split_topic, scratch).count() == len(found)


def test_erased_users_leave_no_trace(spark, split_topic, scratch):
    dump = tables.store_dump(spark, split_topic)
    rows = dump.collect()
    searches = {}
    for r in rows:
        if r.db == 0:
            searches.setdefault(r.zkey, {})[r.member] = r.score
    busiest = max(searches, key=lambda u: (sum(searches[u].values()), u.encode()))
    other = min(searches)

    def plain(users):
        for r in rows:
            score = r.score
            if (r.db, r.zkey) == (2, "hotwordlist"):
                score -= sum(searches[u].get(r.member, 0) for u in users)
            if not (r.db == 0 and r.zkey in users or r.db == 1 and r.member in users) and (
                    score > 0 or score == r.score):
                yield r.db, r.zkey, r.member, score

    assert rows_of(store_jobs.erase_users(spark, split_topic)) == sorted(plain([busiest]))
    both = store_jobs.erase_users(spark, split_topic, [busiest, other, other, "nobody"], f"{scratch}/both")
    assert rows_of(both) == sorted(plain([busiest, other]))
    one = spark.createDataFrame([(busiest,)], "user_id string")
    two = spark.createDataFrame([(other,)], "user_id string")
    assert rows_of(store.without_users(store.without_users(dump, one), two)) == rows_of(both)


@pytest.fixture
def batch_per_file(monkeypatch):
    """Even small files of kept records get a micro-batch each."""
    monkeypatch.setattr(topic, "BATCH_BYTES", 1)


def test_history_and_live_lines_count_once(spark, split_topic, scratch, batch_per_file):
    crashed = []

    def crash(batch):
        if not crashed and batch == 1:
            crashed.append(batch)
            raise RuntimeError("made-up crash before the commit")

    with pytest.raises(Exception, match="made-up crash"):
        serving.history_then_live(spark, split_topic, scratch, on_written=crash)
    expected = plain_history_then_live(spark, split_topic, dt.date(2026, 12, 8))
    assert rows_of(serving.history_then_live(spark, split_topic, scratch)) == expected
    assert rows_of(serving.history_then_live(spark, split_topic, scratch)) == expected
    unreadable = spark.read.parquet(f"{scratch}/history/unreadable_archives")
    assert unreadable.count() == archives.archive_inventory(spark, split_topic).where("NOT readable").count() > 0


def test_live_counts_restart_after_a_lost_commit(spark, split_topic, scratch, batch_per_file):
    """Spark stops between the sink's marker and its own commit."""
    def run():
        return rows_of(streams.stream_query_counts(spark, split_topic, scratch))

    first = run()
    commits = sorted(glob.glob(f"{local_path(scratch)}/checkpoint/commits/[0-9]*"),
                     key=lambda p: int(os.path.basename(p)))
    for file in (commits[-1], os.path.join(os.path.dirname(commits[-1]),
                                           f".{os.path.basename(commits[-1])}.crc")):
        if os.path.exists(file):
            os.remove(file)
    assert run() == first == rows_of(counts.query_counts(parse.search_records(pipeline.topic_lines(
        topic.read_topic_dump(tables.topic_records(spark, split_topic), "clicklog")))))
    rows = spark.readStream.schema("query string").parquet(f"{split_topic}/stop_words.parquet")
    with pytest.raises(ValueError, match="another checkpoint"):
        live.start_live_counts(rows, ["query"], f"{scratch}/live", f"{scratch}/another")


def test_landed_clicks_fill_few_files(spark, small_dir, scratch):
    """A day gets a few files from a batch, however many tasks keep the state."""
    import glob

    from searchlens.plans import serving
    from searchlens.session import local_path

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        assert serving.land_clicks(spark, small_dir, scratch).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    days = glob.glob(f"{local_path(scratch)}/clicks/event_day=*")
    assert days
    assert all(len(glob.glob(f"{day}/*.parquet")) <= serving.FILES_PER_DAY for day in days)


def test_repeated_deliveries_are_compared_without_their_payloads(spark, split_topic):
    records = topic.read_topic_dump(tables.topic_records(spark, split_topic), "clicklog")
    carry = ("partition", "offset", "payload")
    counted = pipeline.parsed_once(pipeline.deliveries(records), carry)
    once = parse.parse_lines(pipeline.delivered_once(records))
    assert rows_of(parse.search_records(pipeline.delivered_once(records)).select("user_id", "query")) == rows_of(
        parse.searches(counted.where("reject_reason IS NULL")).select("user_id", "query")) != []
    assert counted.where("reject_reason IS NULL AND payload IS NOT NULL").count() == 0
    assert counted.where("payload IS NOT NULL").count() == once.where(
        "reject_reason IS NOT NULL AND payload IS NOT NULL").count() > 0
