"""Reports on how users move, against plain Python over the small and the odd tables."""

import datetime as dt
import json
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from searchlens.operators import navigation, segment, timeline
from searchlens.plans import logs, topic
from searchlens.sources import topic as topics


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def searches(spark, folder):
    return timeline.with_file_event_time(logs.folder_searches(spark, folder)).collect()


def best(counts, k):
    """The k members with the highest counts; of equals, the last."""
    return sorted(((n, m) for m, n in counts.items()), key=lambda x: (x[0], x[1].encode()), reverse=True)[:k]


def test_sites(spark, folder, searches):
    sites = defaultdict(list)
    for r in searches:
        host = re.match(r"[^/?#]*", re.sub(r"\A(?i:https?://)", "", r.url))[0]
        sites[re.sub("[A-Z]", lambda m: m[0].lower(), host)].append(r)
    sites.pop("", None)
    assert rows_of(logs.site_traffic(spark, folder)) == sorted(
        (site, len(rows), len({r.user_id for r in rows}), len({r["query"] for r in rows}),
         best(Counter(r["query"] for r in rows), 1)[0][1]) for site, rows in sites.items())


def plain_next(events, k=11):
    users = defaultdict(lambda: defaultdict(set))
    by_user = defaultdict(set)
    for user, time, query in events:
        if time is not None:
            by_user[user].add((time, query.encode()))
    for user, seen in by_user.items():
        line = sorted(seen)
        for (t, q), (then, following) in zip(line, line[1:]):
            if q != following and then - t <= dt.timedelta(minutes=30):
                users[q.decode()][following.decode()].add(user)
    return sorted((q, pos, m, n) for q, found in users.items() for pos, (n, m) in enumerate(
        best({m: len(u) for m, u in found.items()}, k), 1))


def test_next_queries(spark, folder, searches):
    assert rows_of(logs.next_queries(spark, folder)) == plain_next(
        (r.user_id, r.event_time, r["query"]) for r in searches)


def test_a_step_can_cross_hours_and_midnight(spark):
    """Made-up clicks around full hours, and a gap of exactly 30 minutes."""
    day = dt.datetime(2026, 12, 8)
    events = [("u", day.replace(hour=9, minute=59), "a"), ("u", day.replace(hour=10), "b"),
              ("u", day.replace(hour=10, minute=30), "c"), ("u", day.replace(hour=11, second=1), "d"),
              ("v", day.replace(hour=23, minute=50), "a"), ("v", day + dt.timedelta(days=1, minutes=5), "b"),
              ("v", None, "x")]
    timed = spark.createDataFrame(events, "user_id string, event_time timestamp_ntz, query string")
    found = navigation.next_queries(timed, 11).select("query", "pos", "next_query", "users")
    assert rows_of(found) == plain_next(events) == [("a", 1, "b", 2), ("b", 1, "c", 1)]


def test_rising_queries(spark, folder, searches):
    days = defaultdict(Counter)
    for r in searches:
        if day := re.search(r"/(\d{4}-\d\d-\d\d)/[^/]*$", r.file_name):
            days[dt.date.fromisoformat(day[1])][r["query"]] += 1
    expected = []
    for day, counts in days.items():
        if before := days.get(day - dt.timedelta(days=1)):
            rises = {q: n - before[q] for q, n in counts.items() if n > before[q]}
            expected += [(day, pos, q, counts[q], before[q], rise)
                         for pos, (rise, q) in enumerate(best(rises, 101), 1)]
    assert rows_of(logs.rising_queries(spark, folder)) == sorted(expected)


def test_late_by_a_day_but_a_second(spark):
    """A time equal to the next hour's start was a day before."""
    lines = [("/logs/a/2026-12-08/clicks-10.log", time) for time in ("11:00:00", "10:59:59")]
    late = timeline.late_lines(spark.createDataFrame(lines, "file_name string, time string"))
    assert rows_of(late) == [("/logs/a/2026-12-08/clicks-10.log", 1, 1380)]


def test_shipping_resumes_until_nothing_is_missing(spark, folder, monkeypatch):
    """The kept records and what a run publishes stand in for a Kafka topic."""
    held = [topics.read_topic_dump(spark.read.parquet(f"{folder}/topic_records.parquet"), "made-up")]
    sent = []

    def write(envelopes, servers, name, **_):
        sent.append((servers, name))
        held[0] = held[0].unionByName(envelopes.select(
            F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
            F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.col("value").cast("binary").alias("value")))

    first = topic.resume_log_shipping(spark, folder)
    known = Counter()
    for r in topics.read_topic_dump(spark.read.parquet(f"{folder}/topic_records.parquet"), "clicklog").collect():
        try:
            found = json.loads((r.value or b"").decode(), object_pairs_hook=tuple)
        except ValueError:
            continue
        body = dict(found) if isinstance(found, tuple) else {}
        if isinstance(body.get("source"), str) and isinstance(body.get("message"), str) and len(body) == len(found):
            known[body["source"], body["message"]] += 1
    wanted = Counter((r.file_name, re.sub(r"[\r\n]+\Z", "", r.line)) for r in logs.folder_lines(spark, folder).collect())
    assert Counter((r.source, r.message) for r in first.collect()) == wanted - known
    values = [json.loads(r.value) for r in first.collect()]
    assert Counter((v["source"], v["message"]) for v in values) == wanted - known

    monkeypatch.setattr(topics, "read_topic", lambda *_, **__: held[0])
    monkeypatch.setattr(topics, "write_topic", write)
    everything = topic.resume_log_shipping(spark, folder, "made-up:9092", "made-up")
    assert everything.count() == sum(wanted.values())
    assert topic.resume_log_shipping(spark, folder, "made-up:9092", "made-up").count() == 0
    assert sent == [("made-up:9092", "made-up")] * 2


def every_split(run):
    if not run:
        yield []
    for width in range(1, len(run) + 1):
        for rest in every_split(run[width:]):
            yield [run[:width], *rest]


def test_likeliest_terms_equal_those_of_trying_every_split(spark):
    rng = random.Random(6)
    rows = [("北京", 5), ("北京大学", 2), ("大学", 9), ("大学生", 4), ("学生", 9), ("生", 30), (" 京大", None),
            ("京大", 0), ("天", 1), ("天天", 1), ("abc", 7), ("大学", 3), ("", 8)]
    lexicon = segment.weighted_lexicon(spark.createDataFrame(rows, "word string, freq long"))
    weight = {r.word: r.weight for r in lexicon.collect()}
    assert weight["京大"] == 1 and weight["大学"] == 9
    total = sum(weight.values())
    runs = {"".join(rng.choice("北京大学生天") for _ in range(rng.randint(1, 9))) for _ in range(150)}

    def likeliest(run):
        rated = [(math.prod(weight.get(p, 1) / total for p in split), split) for split in every_split(run)
                 if all(len(p) == 1 or p in weight for p in split)]
        top = max(p for p, _ in rated)
        return max((s for p, s in rated if p >= top * (1 - 1e-9)), key=lambda s: [len(p) for p in s])

    queries = spark.createDataFrame([(r,) for r in runs] + [("ABC+天天",), ("天" * 3000,)], "query string")
    terms = dict(segment.segment_queries(queries, lexicon, lexicon.limit(0), segment.likeliest_runs).collect())
    assert terms.pop("ABC+天天") == ["abc", *likeliest("天天")]
    assert "".join(terms.pop("天" * 3000)) == "天" * 3000
    assert terms == {run: likeliest(run) for run in runs}
