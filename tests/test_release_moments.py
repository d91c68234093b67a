"""Hot lists as of each request, live sessions and the released log, against plain Python."""

import hmac
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from searchlens.functions.text import latest_time_at_or_before
from searchlens.operators import moments, navigation, timeline
from searchlens.plans import insights, logs, streams
from searchlens.sources import tables


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def best(counted, k):
    order = sorted(counted.items(), key=lambda x: (x[1], x[0].encode()), reverse=True)
    return [(pos, member, n) for pos, (member, n) in enumerate(order[:k], 1)]


def test_hot_list_as_of_each_request(spark, folder):
    clicks = sorted(tuple(r) for r in streams.topic_searches(spark, folder).select("timestamp", "query").collect())
    asked = tables.page_requests(spark, folder).where("path = '/hotword.lsp'").collect()
    expected, counted, done = [], Counter(), 0
    for request in sorted(asked, key=lambda r: r.requested_at):
        while done < len(clicks) and clicks[done][0] <= request.requested_at:
            counted[clicks[done][1]] += 1
            done += 1
        expected += [(request.request_id, *row) for row in best(counted, 101)]
    assert rows_of(insights.hot_queries_at_request(spark, folder)) == sorted(expected)


@pytest.mark.parametrize("n_moments", [0, 1, 2, 64, 300])
def test_rankings_at_any_number_of_moments(spark, n_moments):
    """More levels than are handed down at once, ties, equal times, and times outside the events'."""
    at = lambda second: F.timestamp_add("SECOND", second, F.lit("2020-01-01 23:00:00").cast("timestamp_ntz"))
    events = spark.range(2000).select(
        at(F.pmod(F.xxhash64("id"), F.lit(9000)).cast("int") + 100).alias("at"),
        F.concat(F.lit("m"), F.floor(F.sqrt(F.pmod(F.hash("id"), F.lit(400)))).cast("string")).alias("member"))
    asked = spark.range(n_moments).select(at(F.pmod(F.hash("id"), F.lit(9500)).cast("int")).alias("at"))
    clicks, expected = rows_of(events), []
    for (moment,) in set(rows_of(asked)):
        expected += [(moment, *row) for row in best(Counter(m for t, m in clicks if t <= moment), 5)]
    assert rows_of(moments.top_k_at(events, asked, 5)) == sorted(expected)


def test_live_sessions_equal_those_of_the_whole_log(spark, data_root, scratch):
    """Records come in no order of time, in several batches, and the job is stopped between them."""
    source = os.path.join(data_root, "sf0.001")
    records = spark.read.parquet(f"{source}/topic_records.parquet")
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(2))
    timed = streams.topic_searches(spark, source).select("user_id", "query", latest_time_at_or_before(
        F.col("timestamp"), F.col("time")).alias("event_time"))
    expected = rows_of(timeline.sessionize(timed))
    for half in (0, 1):
        records.where(part == half).repartition(3).write.mode("append").parquet(f"{scratch}/topic_records.parquet")
        found = streams.stream_user_sessions(spark, scratch, f"{scratch}/job")
    assert rows_of(found) == expected != []


def test_released_log(spark, folder, scratch):
    timed = timeline.with_file_event_time(logs.folder_searches(spark, folder)).where(
        "event_time IS NOT NULL").withColumn("site", navigation.site_of(F.col("url"))).collect()
    users = defaultdict(set)
    for r in timed:
        users[r.query].add(r.user_id)
    name = lambda user: hmac.new(b"made-up key", user.encode(), "sha256").hexdigest()
    expected = sorted((name(r.user_id), r.event_time.replace(minute=0, second=0), r.query, r.url_rank,
                       r.click_order, r.site) for r in timed if len(users[r.query]) >= 5)
    released = insights.shareable_log(spark, folder, b"made-up key", scratch)
    assert rows_of(released) == expected != []
    assert rows_of(spark.read.parquet(f"{scratch}/shareable_log")) == expected
    other = insights.shareable_log(spark, folder)
    assert other.count() == len(expected) and not other.join(released, "user").count()
