"""An eight-line log whose three views were worked out by hand."""

from pyspark.sql import functions as F

from searchlens.operators import counts, parse, rank, segment

# The log, users and words below are made up for the test.
DICTIONARY = ["北京", "上海", "天气", "大学", "北京大学"]
STOP_WORDS = ["的"]
GOLDEN = [
    ("001", "[北京天气]"), ("001", "[北京天气]"), ("001", "[上海天气]"),
    ("002", "[北京天气]"), ("002", "[北京的北京]"), ("003", "[北京大学+NBA]"),
    ("004", "[]"), ("005", "[北京 天气]"),
]


def golden_lines(spark):
    rows = [("golden.log", f"08:00:00\t{u}\t{q}\t2 1\tsite.example/a") for u, q in GOLDEN]
    return spark.createDataFrame(rows, "file_name string, line string")


def views(spark):
    s = parse.search_records(golden_lines(spark))
    uqc = counts.user_query_counts(s)
    words = spark.createDataFrame([(w,) for w in DICTIONARY], "word string")
    stops = spark.createDataFrame([(w,) for w in STOP_WORDS], "word string")
    seg = segment.segment_queries(uqc.select("query").distinct(), words, stops)
    return uqc, seg, counts.term_user_counts(uqc, seg)


def test_hot_queries(spark):
    uqc, _, _ = views(spark)
    top = rank.top_k(counts.query_counts_from_user_counts(uqc), 101, "cnt", "query")
    got = [(r["pos"], r["query"], r["cnt"]) for r in top.orderBy("pos").collect()]
    assert got == [(1, "北京天气", 3), (2, "北京的北京", 1), (3, "北京大学+NBA", 1), (4, "上海天气", 1)]


def test_user_query_counts(spark):
    uqc, _, _ = views(spark)
    assert sorted(tuple(r) for r in uqc.select("user_id", "query", "cnt").collect()) == sorted([
        ("001", "北京天气", 2), ("001", "上海天气", 1), ("002", "北京的北京", 1),
        ("002", "北京天气", 1), ("003", "北京大学+NBA", 1)])


def test_term_user_counts(spark):
    _, seg, tuc = views(spark)
    assert sorted(tuple(r) for r in tuc.select("term", "user_id", "cnt").collect()) == sorted([
        ("北京", "002", 3), ("北京", "001", 2), ("天气", "001", 3), ("天气", "002", 1),
        ("上海", "001", 1), ("北京大学", "003", 1), ("nba", "003", 1)])
    terms = {r["query"]: r["terms"] for r in seg.collect()}
    assert terms["北京的北京"] == ["北京", "北京"]
    assert terms["北京大学+NBA"] == ["北京大学", "nba"]


def test_user_pages(spark):
    uqc, _, _ = views(spark)
    users = counts.active_users(uqc)
    p1 = rank.page_of_sorted(users, "user_id", 1, 2).orderBy("pos").collect()
    assert [(r["user_id"], r["has_prev"], r["has_next"]) for r in p1] == [
        ("001", False, True), ("002", False, True)]
    p2 = rank.page_of_sorted(users, "user_id", 2, 2).collect()
    assert [(r["user_id"], r["has_prev"], r["has_next"]) for r in p2] == [("003", True, False)]
    assert rank.page_of_sorted(users, "user_id", 3, 2).count() == 0
    assert [r["user_id"] for r in rank.page_of_sorted(users, "user_id", 0, 2).collect()] == [
        "001", "002"]


def test_views_sum_to_searches(spark):
    uqc, _, tuc = views(spark)
    assert uqc.agg(F.sum("cnt")).first()[0] == 6
    assert counts.query_counts_from_user_counts(uqc).agg(F.sum("cnt")).first()[0] == 6
    assert tuc.agg(F.sum("cnt")).first()[0] == 12
