"""Rankings, paging and sessions against brute-force Python on built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from searchlens.functions.requests import first_param, page_number
from searchlens.operators import rank, timeline


def test_with_positions_numbers_every_row(spark):
    rng = random.Random(3)
    ids = sorted({f"{rng.randint(0, 10**6):07d}" for _ in range(3000)} | {"", "7", "007"})
    df = spark.createDataFrame([(u,) for u in ids], "user_id string").repartition(7)
    got = rank.with_positions(spark, df, "user_id", "n", total="total").collect()
    assert sorted((r["n"], r["user_id"]) for r in got) == list(enumerate(ids, start=1))
    assert {r["total"] for r in got} == {len(ids)}


def test_top_k_per_key_ties(spark):
    rows = [("u", "a", 2), ("u", "b", 2), ("u", "c", 3), ("v", "a", 1)]
    df = spark.createDataFrame(rows, "user_id string, query string, cnt long")
    got = rank.top_k_per_key(df, "user_id", 2, "cnt", "query").collect()
    assert sorted((r["user_id"], r["pos"], r["query"]) for r in got) == [
        ("u", 1, "c"), ("u", 2, "b"), ("v", 1, "a")]


def test_pages_cover_every_user_once(spark):
    users = spark.createDataFrame([(f"u{i:03d}",) for i in range(37)], "user_id string")
    seen = []
    for page in range(1, 6):
        rows = rank.page_of_sorted(users, "user_id", page, 10).orderBy("pos").collect()
        seen += [r["user_id"] for r in rows]
        if rows:
            assert rows[0]["has_prev"] == (page > 1)
            assert rows[0]["has_next"] == (page * 10 < 37)
    assert seen == [f"u{i:03d}" for i in range(37)]


def test_request_parameters(spark):
    # Made-up raw query strings as a web server logs them.
    cases = [("key=7&key=8", "key", "7"), ("a=1&key=x=y", "key", "x=y"), ("key", "key", ""),
             ("keys=1", "key", None), ("", "key", None), ("key=%207", "key", "%207")]
    df = spark.createDataFrame([(q, n) for q, n, _ in cases], "qs string, name string")
    got = [df.where(F.col("qs") == q).select(first_param(F.col("qs"), n).alias("v")).first()["v"]
           for q, n, _ in cases]
    assert got == [e for _, _, e in cases]
    pages = [(None, 1), ("", 1), ("0", 1), ("-1", 1), ("abc", None), ("2.5", None),
             (" 3", 3), ("03", 3), ("+4", 4), ("9" * 40, None), ("-" + "9" * 40, 1)]
    df = spark.createDataFrame([(v,) for v, _ in pages], "v string")
    got = {r["v"]: r["p"] for r in df.select("v", page_number(F.col("v")).alias("p")).collect()}
    assert [got[v] for v, _ in pages] == [p for _, p in pages]


def brute_sessions(clicks, gap=1800):
    out = []
    by_user = {}
    for u, t, q in clicks:
        by_user.setdefault(u, []).append((t, q))
    for u, items in by_user.items():
        items.sort()
        cur = None
        for t, q in items:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                if cur:
                    out.append(cur)
                cur = {"user": u, "start": t, "end": t, "clicks": 0, "queries": set()}
            cur["end"] = t
            cur["clicks"] += 1
            cur["queries"].add(q)
        out.append(cur)
    return sorted((s["user"], s["start"], s["end"], s["clicks"], len(s["queries"])) for s in out)


def test_sessions_match_brute_force(spark):
    # Made-up clicks: a crawler and a few users.
    rng = random.Random(5)
    base = dt.datetime(2026, 12, 1, 0, 0, 0)
    clicks = []
    for _ in range(2500):
        u = rng.choice(["crawler", "crawler", "crawler", "a", "b", "", "c"])
        # Gaps straddle the 30-minute limit and the hourly buckets.
        t = base + dt.timedelta(seconds=rng.choice([0, 1799, 1800, 1801, 3599, 3600])
                                * rng.randint(0, 40) + rng.randint(0, 5))
        clicks.append((u, t, rng.choice(["q1", "q2", "q3"])))
    df = spark.createDataFrame(clicks, "user_id string, event_time timestamp_ntz, query string")
    got = sorted(tuple(r) for r in timeline.sessionize(df).collect())
    assert got == brute_sessions(clicks)


def test_event_time_goes_back_a_day(spark):
    rows = [("/x/2026-12-02/clicks-00.log", "23:59:30"), ("/x/2026-12-02/clicks-05.log", "05:10:00"),
            ("/x/2026-12-02/clicks-05.log", "25:00:00"), ("/x/2026-12-02/other.log", "05:10:00")]
    df = spark.createDataFrame(rows, "file_name string, time string")
    got = [r["event_time"] for r in timeline.with_file_event_time(df).collect()]
    assert got == [dt.datetime(2026, 12, 1, 23, 59, 30), dt.datetime(2026, 12, 2, 5, 10), None, None]
    late = timeline.late_lines(df).collect()
    assert [(r["file_name"], r["late"], r["max_minutes"]) for r in late] == [
        ("/x/2026-12-02/clicks-00.log", 1, 0)]
