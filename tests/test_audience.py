"""Reach, returning users and activity around requests, against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from searchlens.functions.text import latest_time_at_or_before
from searchlens.operators import navigation, timeline
from searchlens.plans import archives, insights, logs, streams, topic
from searchlens.session import local_path
from searchlens.sources import tables


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def clicks(spark, folder):
    timed = timeline.with_file_event_time(logs.folder_searches(spark, folder))
    return timed.where("event_time IS NOT NULL").select(
        "user_id", "event_time", navigation.site_of(F.col("url")).alias("site")).collect()


def test_cube(spark, folder, clicks):
    count, users = Counter(), defaultdict(set)
    for r in clicks:
        if r.site:
            for cell in product((r.event_time.date(), None), (r.event_time.hour, None), (r.site, None)):
                count[cell] += 1
                users[cell].add(r.user_id)
    found = {(r.day, r.hour, r.site): r for r in insights.audience_cube(spark, folder).collect()}
    assert {cell: r.clicks for cell, r in found.items()} == count
    assert all(abs(found[cell].users - len(seen)) <= 0.02 * len(seen) for cell, seen in users.items())


def test_retention(spark, folder, clicks):
    days = defaultdict(set)
    for r in clicks:
        days[r.user_id].add(r.event_time.date())
    expected = Counter((min(seen), (day - min(seen)).days) for seen in days.values() for day in seen)
    assert rows_of(insights.user_retention(spark, folder)) == sorted((*k, n) for k, n in expected.items())


def test_activity_around_persona_requests(spark, folder, clicks):
    times = defaultdict(list)
    for r in clicks:
        times[r.user_id].append(r.event_time)
    expected, half = [], dt.timedelta(minutes=30)
    for r in tables.page_requests(spark, folder).where("path = '/persona.lsp'").collect():
        keys = [p.partition("=")[2] for p in r.query_string.split("&") if p.partition("=")[0] == "key"]
        if keys:
            apart = [t - r.requested_at for t in times[keys[0]]]
            expected.append((r.request_id, keys[0], sum(-half <= x <= dt.timedelta(0) for x in apart),
                             sum(dt.timedelta(0) < x <= half for x in apart)))
    assert rows_of(insights.persona_view_activity(spark, folder)) == sorted(expected)


def test_deep_pages_equal_shallow_ones(spark, small_dir, monkeypatch):
    shallow = rows_of(logs.user_page(spark, small_dir, page=3))
    monkeypatch.setattr(logs, "HEAD_OF_LIST", 0)
    assert rows_of(logs.user_page(spark, small_dir, page=3)) == shallow != []


def test_unreadable_archives_are_listed(spark, small_dir, scratch):
    archives.scan_log_archives(spark, small_dir, scratch)
    listed = spark.read.parquet(f"{scratch}/unreadable_archives")
    bad = archives.archive_inventory(spark, small_dir).where("NOT readable")
    assert rows_of(listed.select("path")) == rows_of(bad.select("path")) != []
    assert os.path.isdir(f"{local_path(scratch)}/unpacked")


def test_stream_reports_equal_batch_ones(spark, small_dir):
    """Live hours, terms, users and rejects of the topic, each against a batch count."""
    searches = streams.pipeline.parse.search_records(streams.pipeline.topic_lines(
        streams.topic.read_topic_dump(tables.topic_records(spark, small_dir), "clicklog"))).cache()
    users = searches.select("user_id").distinct().count()
    assert abs(streams.stream_approx_distinct_users(spark, small_dir).first().users - users) <= 0.02 * users
    event_time = latest_time_at_or_before(F.col("timestamp"), F.col("time"))
    hours = timeline.hourly_query_counts(searches.select("query", event_time.alias("event_time")))
    assert rows_of(streams.stream_hourly_query_counts(spark, small_dir)) == rows_of(hours) != []
    assert rows_of(streams.stream_quarantine(spark, small_dir)) == rows_of(
        topic.rejected_envelopes(spark, small_dir)) != []
    assert rows_of(streams.stream_user_query_counts(spark, small_dir).select("user_id", "query", "cnt")) == rows_of(
        streams.topic_user_query_counts(spark, small_dir))
    searches.unpersist()


def test_live_user_estimate_goes_on_after_a_stop(spark, small_dir, scratch):
    """Records come in two runs; the sketch of the first is kept."""
    records = spark.read.parquet(f"{small_dir}/topic_records.parquet")
    half = F.pmod(F.xxhash64("partition", "offset"), F.lit(2))
    for part in (0, 1):
        records.where(half == part).write.mode("append").parquet(f"{scratch}/topic_records.parquet")
        found = streams.stream_approx_distinct_users(spark, scratch, f"{scratch}/job").first().users
    users = streams.topic_searches(spark, small_dir).select("user_id").distinct().count()
    assert abs(found - users) <= 0.02 * users
