"""Plan shapes and laws over the smallest tables."""

from pyspark.sql import functions as F

from searchlens.plans import logs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_run_without_python(spark, small_dir):
    for df in (logs.query_counts(spark, small_dir), logs.user_query_counts(spark, small_dir),
               logs.term_user_counts(spark, small_dir)):
        text = plan_text(df)
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_hot_list_has_no_global_sort(spark, small_dir):
    text = plan_text(logs.hot_queries(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_personas_limit_before_the_shuffle(spark, small_dir):
    text = plan_text(logs.personas(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(logs.search_records(spark, small_dir))
    assert "StringEndsWith(file_name,.log)" in text


def test_persona_equals_personas_for_that_user(spark, small_dir):
    user = logs.personas(spark, small_dir).groupBy("user_id").count().orderBy(
        F.col("count").desc(), "user_id").first()["user_id"]
    one = sorted(tuple(r) for r in logs.persona(spark, small_dir, user).collect())
    every = sorted(tuple(r)[1:] for r in logs.personas(spark, small_dir)
                   .where(F.col("user_id") == user).collect())
    assert one == every and one


def test_views_agree(spark, small_dir):
    searches = logs.search_records(spark, small_dir).count()
    assert logs.query_counts(spark, small_dir).agg(F.sum("cnt")).first()[0] == searches
    assert logs.user_query_counts(spark, small_dir).agg(F.sum("cnt")).first()[0] == searches
    occurrences = logs.term_occurrences(spark, small_dir).count()
    assert logs.term_user_counts(spark, small_dir).agg(F.sum("cnt")).first()[0] == occurrences
