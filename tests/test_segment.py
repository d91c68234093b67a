"""Segmentation against a brute-force reading of the rule, on built rows."""

import random

import regex
from pyspark.sql import functions as F

from searchlens.operators import segment

WORDS = ["北京", "北京大学", "大学", "大学生", "天气", "上海", "海天", "天", "生活",
         "学生", "中华人民共和国", "人民", "共和国", "𠀀𠀁"]
STOPS = ["的", "the", "and"]
HAN = regex.compile(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", regex.V1)


def brute_force(query, words, stops):
    """The rule as written: runs, lower-case non-Han runs, longest match."""
    out = []
    for m in HAN.finditer(query):
        run = m.group(0)
        if not regex.match(r"\p{Han}", run):
            out.append(run.lower())
            continue
        i = 0
        while i < len(run):
            best = 1
            for j in range(len(run), i + 1, -1):
                if run[i:j] in words:
                    best = j - i
                    break
            out.append(run[i:i + best])
            i += best
    return [t for t in out if t not in stops]


def run_segment(spark, queries, words=WORDS, stops=STOPS):
    qdf = spark.createDataFrame([(q,) for q in queries], "query string").distinct()
    wdf = spark.createDataFrame([(w,) for w in words], "word string")
    sdf = spark.createDataFrame([(s,) for s in stops], "word string")
    return {r["query"]: r["terms"] for r in segment.segment_queries(qdf, wdf, sdf).collect()}


def test_fixed_cases(spark):
    cases = {
        "北京大学生活": ["北京大学", "生活"],
        "北京天气+NBA": ["北京", "天气", "nba"],
        "中华人民共和国的天": ["中华人民共和国", "天"],
        "上海天气": ["上海", "天气"],
        "The+Cat and 狗": ["cat", "狗"],
        "+++": [],
        "的的": [],
        "x1y2 Z9": ["x1y2", "z9"],
        "𠀀𠀁𠀂": ["𠀀𠀁", "𠀂"],
        "ÄBC北京": ["äbc", "北京"],
        "a　b": ["a", "b"],
    }
    got = run_segment(spark, list(cases))
    for q, terms in cases.items():
        assert got[q] == terms, q


def test_random_queries_match_brute_force(spark):
    rng = random.Random(11)
    alphabet = list("北京大学生活天气上海中华人民共和国的") + ["𠀀", "𠀁", "+", " ", "A", "b", "1", "é"]
    queries = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14)))
               for _ in range(400)]
    got = run_segment(spark, queries)
    for q in set(queries):
        assert got[q] == brute_force(q, set(WORDS), set(STOPS)), q


def test_every_query_gets_a_row(spark):
    queries = ["", "+", "的", "北京"]
    got = run_segment(spark, queries)
    assert set(got) == set(queries)
    assert got[""] == [] and got["+"] == [] and got["的"] == []


def test_clean_lexicon_and_stop_words(spark):
    # Made-up raw entries with the kinds of dirt a word list collects.
    raw = spark.createDataFrame(
        [(" 北京",), ("北京\t",), ("北京",), ("",), ("  ",), ("ABC",), ("abc",), ("\x0b天\r",)],
        "word string")
    got = {r["word"]: r["entries"] for r in segment.clean_lexicon(raw).collect()}
    assert got == {"北京": 3, "ABC": 1, "abc": 1, "天": 1}
    stops = spark.createDataFrame([("The ",), ("the",), ("的",)], "word string")
    assert sorted(r["word"] for r in segment.clean_stop_words(stops).collect()) == ["the", "的"]


def test_no_python_in_segmentation_plan(spark):
    qdf = spark.createDataFrame([("北京天气",)], "query string")
    wdf = spark.createDataFrame([(w,) for w in WORDS], "word string")
    plan = segment.segment_queries(qdf, wdf, wdf.limit(0))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert plan.where(F.size("terms") == 2).count() == 1
