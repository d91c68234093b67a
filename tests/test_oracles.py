"""Reports compared with their reference SQL (DuckDB) over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import math
import os

import duckdb
import pytest

from searchlens.plans import logs, logs_sql, store, store_sql, topic, topic_sql

PAIRS = {
    "scan_log_folder": (logs.scan_log_folder, logs_sql.SCANNED_LINES_SQL),
    "parse_click_lines": (logs.parse_click_lines, logs_sql.PARSED_LINES_SQL),
    "valid_click_records": (logs.valid_click_records, logs_sql.VALID_RECORDS_SQL),
    "rejected_click_lines": (logs.rejected_click_lines, logs_sql.REJECTED_LINES_SQL),
    "search_records": (logs.search_records, logs_sql.SEARCHES_SQL),
    "reject_reason_summary": (logs.reject_reason_summary, logs_sql.REJECT_SUMMARY_SQL),
    "query_counts": (logs.query_counts, logs_sql.QUERY_COUNTS_SQL),
    "user_query_counts": (logs.user_query_counts, logs_sql.USER_QUERY_COUNTS_SQL),
    "active_users": (logs.active_users, logs_sql.ACTIVE_USERS_SQL),
    "query_user_reach": (logs.query_user_reach, logs_sql.QUERY_USER_REACH_SQL),
    "user_profiles": (logs.user_profiles, logs_sql.USER_PROFILES_SQL),
    "hot_queries": (logs.hot_queries, logs_sql.HOT_QUERIES_SQL),
    "persona": (logs.persona, logs_sql.PERSONA_SQL),
    "personas": (logs.personas, logs_sql.PERSONAS_SQL),
    "user_page": (logs.user_page, logs_sql.USER_PAGE_SQL),
    "daily_hot_queries": (logs.daily_hot_queries, logs_sql.DAILY_HOT_QUERIES_SQL),
    "query_rank_clicks": (logs.query_rank_clicks, logs_sql.QUERY_RANK_CLICKS_SQL),
    "clean_lexicon": (logs.clean_lexicon, logs_sql.CLEAN_LEXICON_SQL),
    "late_lines": (logs.late_lines, logs_sql.LATE_LINES_SQL),
    "hourly_query_counts": (logs.hourly_query_counts, logs_sql.HOURLY_QUERY_COUNTS_SQL),
    "user_sessions": (logs.user_sessions, logs_sql.USER_SESSIONS_SQL),
    "read_topic": (topic.read_topic, topic_sql.READ_TOPIC_SQL),
    "topic_payloads": (topic.topic_payloads, topic_sql.TOPIC_PAYLOADS_SQL),
    "unwrap_envelopes": (topic.unwrap_envelopes, topic_sql.UNWRAP_ENVELOPES_SQL),
    "rejected_envelopes": (topic.rejected_envelopes, topic_sql.REJECTED_ENVELOPES_SQL),
    "duplicate_deliveries": (topic.duplicate_deliveries, topic_sql.DUPLICATE_DELIVERIES_SQL),
    "delivery_reconciliation": (topic.delivery_reconciliation,
                                topic_sql.DELIVERY_RECONCILIATION_SQL),
    "store_views": (store.store_views, store_sql.STORE_VIEWS_SQL),
    "hot_queries_page": (store.hot_queries_page, store_sql.HOT_QUERIES_PAGE_SQL),
    "store_personas": (store.store_personas, store_sql.STORE_PERSONAS_SQL),
    "persona_page_requests": (store.persona_page_requests, store_sql.PERSONA_PAGE_REQUESTS_SQL),
    "user_list_page_requests": (store.user_list_page_requests,
                                store_sql.USER_LIST_PAGE_REQUESTS_SQL),
    "store_consistency_check": (store.store_consistency_check,
                                store_sql.STORE_CONSISTENCY_CHECK_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, bytearray, bytes)):
        return tuple(v) if isinstance(v, list) else bytes(v)
    return v


def _views(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder, name):
    fn, sql = PAIRS[name]
    con = _views(folder)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    df = fn(spark, folder)
    assert set(cols) <= set(df.columns)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in row) for row in expected), key=repr)
    assert got == want
