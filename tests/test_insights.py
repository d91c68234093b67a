"""Sketches against exact answers, clustering and word discovery on built rows."""

import math
import random

from searchlens.operators import clusters, discovery, sketches


def made_up_searches(spark, n=20000, seed=4):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        u = "crawler" if rng.random() < 0.3 else f"u{rng.randint(0, 3000)}"
        q = f"q{int(rng.paretovariate(1.2)) % 5000}"
        rows.append((u, q))
    rows.append(("", "q1"))
    return spark.createDataFrame(rows, "user_id string, query string"), rows


def test_reach_estimates_within_bounds(spark):
    df, rows = made_up_searches(spark)
    exact = {}
    for u, q in rows:
        exact.setdefault(q, set()).add(u)
    got = {r["query"]: (r["cnt"], r["users"])
           for r in sketches.approx_reach(df, "query", "user_id", "users").collect()}
    assert set(got) == set(exact)
    for q, users in exact.items():
        cnt, est = got[q]
        assert est <= cnt
        assert abs(est - len(users)) <= max(1.0, 0.05 * len(users))
    total = sketches.approx_distinct(df, "user_id", "users").first()["users"]
    assert abs(total - len({u for u, _ in rows})) <= 0.02 * len({u for u, _ in rows})


def test_heavy_hitters_and_quantiles(spark):
    df, rows = made_up_searches(spark)
    freq = {}
    for _, q in rows:
        freq[q] = freq.get(q, 0) + 1
    top = sketches.approx_top(df, "query", 20).collect()
    ranked = sorted(freq.items(), key=lambda kv: (-kv[1], tuple(-ord(c) for c in kv[0])))
    c20 = ranked[19][1]
    assert len(top) == 20
    for r in top:
        assert abs(r["cnt"] - freq[r["query"]]) <= 0.01 * freq[r["query"]]
        assert freq[r["query"]] >= 0.99 * c20
    counts_df = spark.createDataFrame([(c,) for c in freq.values()], "cnt long")
    values = sorted(freq.values())
    n = len(values)
    for r in sketches.approx_quantiles(counts_df, "cnt", [0.5, 0.9, 0.99]).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert min(abs(k - target) for k in ranks) <= 0.005 * n


def test_heavy_hitters_among_more_values_than_one_sketch_tracks(spark):
    # 100 values with 300 rows and more stand among 20,000 single ones.
    hot = spark.range(100).selectExpr("concat('hot', id) as query",
                                      "explode(sequence(1, 300 + 3 * id)) as i")
    rare = spark.range(20000).selectExpr("concat('rare', id) as query", "1L as i")
    df = hot.select("query").union(rare.select("query")).repartition(4)
    top = sketches.approx_top(df, "query", 100, tracked=1024).collect()
    assert {r["query"] for r in top} == {f"hot{i}" for i in range(100)}
    for r in top:
        exact = 300 + 3 * int(r["query"][3:])
        assert abs(r["cnt"] - exact) <= 0.01 * exact


def test_clusters_separate_obvious_groups(spark):
    rows = []
    for i in range(30):
        for t in ["足球", "篮球", "比赛"]:
            rows.append((t, f"sport{i}", 1 + i % 3))
        for t in ["菜谱", "做饭", "烘焙"]:
            rows.append((t, f"cook{i}", 1 + i % 2))
    tuc = spark.createDataFrame(rows, "term string, user_id string, cnt long")
    got = {r["user_id"]: r["cluster"] for r in clusters.cluster_users(tuc, k=2).collect()}
    assert len({got[f"sport{i}"] for i in range(30)}) == 1
    assert len({got[f"cook{i}"] for i in range(30)}) == 1
    assert got["sport0"] != got["cook0"]


def test_discovery_finds_a_repeated_unknown_word(spark, scratch):
    # Made-up queries: the unknown word 鸡蛋 appears inside many different runs.
    queries = [(f"{pre}鸡蛋{post}", 5) for pre in ["买", "煮", "炒", "卖"] for post in ["饼", "汤", "面"]]
    queries += [("天气", 50), ("北京天气", 20)]
    qc = spark.createDataFrame(queries, "query string, cnt long")
    words = spark.createDataFrame([("天气",), ("北京",)], "word string")
    stops = spark.createDataFrame([("的",)], "word string")
    found = discovery.discover_words(spark, qc, words, stops, scratch, min_clicks=20, min_runs=3,
                                     min_cohesion=0.3)
    got = {r["word"]: r["round"] for r in found.collect()}
    assert got["鸡蛋"] == 1
    assert "天气" not in got


def test_discovery_grows_long_words_without_stop_words(spark, scratch):
    # Made-up queries: one unknown word of six characters, often after 的.
    queries = [(f"{pre}的哈尔滨工业大", 10) for pre in "买煮炒卖"]
    qc = spark.createDataFrame(queries, "query string, cnt long")
    empty = spark.createDataFrame([], "word string")
    stops = spark.createDataFrame([("的",)], "word string")
    found = discovery.discover_words(spark, qc, empty, stops, scratch)
    assert [(r["word"], r["clicks"]) for r in found.collect()] == [("哈尔滨工业大", 40)]
