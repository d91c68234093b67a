"""Line parsing and envelope unwrapping on hand-written edge cases."""

import pytest
from pyspark.sql import functions as F

from searchlens.functions.text import unwrap_message
from searchlens.operators import parse

IDEO = "\N{IDEOGRAPHIC SPACE}"
FW_ONE = "\N{FULLWIDTH DIGIT ONE}"

# (line, expected query, expected reject reason)
LINE_CASES = [
    ("08:00:01\t007\t[北京+天气]\t3 1\ta.example/x", "北京+天气", None),
    ("t u [q] 1 2 x\n", "q", None),
    ("t u [q] 1 2 x \t\r\n", "q", None),
    ("t u [] 1 2 x", "", None),
    ("t u abcd 1 2 x", "bc", None),
    ("t u [[q]] 1 2 x", "[q]", None),
    ("t u [Q] 1 2 x", "Q", None),
    ("t\t\t[q]\t1 2\tx", "q", None),
    ("\tu\t[q]\t1 2\tx", "q", None),
    (f"t u [a{IDEO}b] 1 2 x", f"a{IDEO}b", None),
    ("t u [q] +1 -02 x", "q", None),
    ("t u [😀𠀀] 1 2 x", "😀𠀀", None),
    ("t u [a b] 1 2 x", None, "field_count"),
    ("t u [q] 1  2 x", None, "field_count"),
    (" t u [q] 1 2 x", None, "field_count"),
    ("t u [q] 1 2 ", None, "field_count"),
    ("", None, "field_count"),
    ("t u q 1 2 x", None, "short_query"),
    ("t u [q] one 2 x", None, "bad_int"),
    ("t u [q] 1.5 2 x", None, "bad_int"),
    ("t u [q] 1 2147483648 x", None, "bad_int"),
    ("t u [q] 1 -2147483648 x", "q", None),
    (f"t u [q] {FW_ONE} 2 x", None, "bad_int"),
    ("t u [q] 0x1 2 x", None, "bad_int"),
    ("t u [q] 1\x0b2 x", "q", None),
    (None, None, "no_message"),
]


def test_line_edge_cases(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(LINE_CASES)]
    df = spark.createDataFrame(rows, "id int, line string")
    got = {r["id"]: r for r in parse.parse_lines(df).collect()}
    for i, (line, query, reason) in enumerate(LINE_CASES):
        r = got[i]
        assert r["reject_reason"] == reason, line
        assert r["query"] == query, line
        if reason is not None:
            assert r["user_id"] is None and r["url_rank"] is None


def test_fields_are_typed(spark):
    df = spark.createDataFrame([("08:00:01\t007\t[q]\t+3 -1\ta.example/x",)], "line string")
    r = parse.parse_lines(df).first()
    assert (r["time"], r["user_id"], r["url_rank"], r["click_order"], r["url"]) == (
        "08:00:01", "007", 3, -1, "a.example/x")


def test_valid_plus_rejected_equals_input(spark):
    rows = [(line,) for line, _, _ in LINE_CASES if line is not None] * 3
    df = spark.createDataFrame(rows, "line string").withColumn("file_name", F.lit("f.log"))
    parsed = parse.parse_lines(df)
    assert parse.valid_records(parsed).count() + parse.rejected(parsed).count() == len(rows)
    assert parse.searches(parse.valid_records(parsed)).where(F.col("query") == "").count() == 0


def test_line_is_split_once(spark):
    df = spark.createDataFrame([("a.log", "t u [q] 1 2 x")], "file_name string, line string")
    plan = parse.search_records(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_scan_keeps_only_log_files(spark):
    rows = [("/a/2026-12-01/clicks-00.log", "x"), ("/a/2026-12-01/clicks-00.log.1", "y"),
            ("/a/2026-12-01/clicks-00.log.tmp", "z"), ("/a/2026-12-01/clicks-00.LOG", "w"),
            ("/a/2026-12-01/clicks-00.log", "x"), ("/a/2026-12-01/clicks-00.log", "")]
    df = spark.createDataFrame(rows, "file_name string, line string")
    assert sorted(r["line"] for r in parse.scan_log_folder(df).collect()) == ["", "x", "x"]


# (payload, expected line).  Payloads are made up for the test.
ENVELOPES = [
    ('{"message":"t u [q] 1 2 x","source":"a.log","offset":9}', "t u [q] 1 2 x"),
    ('{"message":""}', ""),
    ('  {"message":"a\\tb\\u00e9"}\n', "a\tbé"),
    (None, None), ("", None), ("{oops", None), ("null", None), ("{}", None),
    ('{"message":null}', None), ('{"message":42}', None), ('{"message":true}', None),
    ('{"message":["t u [q] 1 2 x"]}', None), ('{"message":{"a":1}}', None),
    ('{"Message":"t u [q] 1 2 x"}', None), ("t u [q] 1 2 x", None),
    ("{'message':'a'}", None), ('{"message":"a","message":"b"}', None),
    ('{"message":"a"} trailing', None), ('["not", "an", "object"]', None),
]


@pytest.mark.parametrize("payload,expected", ENVELOPES)
def test_unwrap(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "payload string")
    assert df.select(unwrap_message(F.col("payload")).alias("l")).first()["l"] == expected


def test_an_envelope_is_one_object_and_nothing_else(spark):
    from searchlens.functions.text import strict_json_object, unwrap_message

    # Made-up payloads; only the first two are envelopes.
    payloads = ['{"message":"a"}', ' {"x":{"y":1},"message":"a"}\n', '{"message":"a"} {"b":1}',
                '{"message":"a"}}', '{"message":"a"} junk}', '{"message":"a"},{"message":"b"}',
                '[{"message":"a"}]', '1,{"message":"a"}', "", None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string").select(
        "i", unwrap_message(F.col("p")).alias("m"),
        strict_json_object(F.col("p")).isNotNull().alias("o")).orderBy("i").collect()
    assert [r["m"] for r in rows] == ["a", "a"] + [None] * 8
    assert [r["o"] for r in rows] == [True, True] + [False] * 8


def test_hours_that_a_clock_change_skips(spark):
    from searchlens.functions.text import start_of_hour

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        time = F.expr("timestamp_ntz'2026-03-08 02:10:05'")
        assert str(spark.range(1).select(start_of_hour(time)).first()[0]) == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
