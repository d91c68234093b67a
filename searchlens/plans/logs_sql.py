"""Reference SQL (DuckDB dialect) for the log-folder reports.

Each constant states, over the raw tables registered as views under their
own names, what one report in ``searchlens.plans.logs`` returns.  The SQL
shares no code with the Spark jobs -- it re-derives tokens with its own
regular expressions -- so the tests compare two independent routes.
Segmentation has no SQL form here; its tests use a brute-force check.
"""

# Lines are parsed by splitting at single ASCII white space after trailing
# white space is removed.
def parsed_lines_cte(source_sql: str, carry: str = "file_name") -> str:
    """CTEs ``tok``, ``parsed``, ``records`` and ``searches`` over the rows of
    ``source_sql`` (which has a ``line`` column and the ``carry`` columns)."""
    return r"""
WITH scanned AS (""" + source_sql + r"""
), tok AS (
  SELECT """ + carry + r""", line,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM scanned
), parsed AS (
  SELECT """ + carry + r""", line, t,
         CASE WHEN line IS NULL THEN 'no_message'
              WHEN len(t) <> 6 THEN 'field_count'
              WHEN length(t[3]) < 2 THEN 'short_query'
              WHEN NOT (regexp_full_match(t[4], '[+-]?[0-9]+') AND TRY_CAST(t[4] AS INTEGER) IS NOT NULL
                    AND regexp_full_match(t[5], '[+-]?[0-9]+') AND TRY_CAST(t[5] AS INTEGER) IS NOT NULL)
                THEN 'bad_int' END AS reject_reason
  FROM tok
), records AS (
  SELECT """ + carry + r""", line,
         CASE WHEN reject_reason IS NULL THEN t[1] END AS time,
         CASE WHEN reject_reason IS NULL THEN t[2] END AS user_id,
         CASE WHEN reject_reason IS NULL THEN substring(t[3], 2, length(t[3]) - 2) END AS query,
         CASE WHEN reject_reason IS NULL THEN CAST(t[4] AS INTEGER) END AS url_rank,
         CASE WHEN reject_reason IS NULL THEN CAST(t[5] AS INTEGER) END AS click_order,
         CASE WHEN reject_reason IS NULL THEN t[6] END AS url,
         reject_reason
  FROM parsed
), searches AS (
  SELECT """ + carry + r""", time, user_id, query, url_rank, click_order, url
  FROM records WHERE reject_reason IS NULL AND query <> ''
)
"""


_PARSED = parsed_lines_cte(
    "SELECT file_name, line FROM click_lines WHERE suffix(file_name, '.log')")

SCANNED_LINES_SQL = "SELECT file_name, line FROM click_lines WHERE suffix(file_name, '.log')"

PARSED_LINES_SQL = _PARSED + """
SELECT file_name, line, time, user_id, query, url_rank, click_order, url, reject_reason FROM records
"""

VALID_RECORDS_SQL = _PARSED + """
SELECT file_name, time, user_id, query, url_rank, click_order, url
FROM records WHERE reject_reason IS NULL
"""

REJECTED_LINES_SQL = _PARSED + """
SELECT file_name, line, reject_reason FROM records WHERE reject_reason IS NOT NULL
"""

SEARCHES_SQL = _PARSED + "SELECT * FROM searches"

REJECT_SUMMARY_SQL = _PARSED + """
SELECT file_name, reject_reason, count(*) AS lines,
       count(*) / any_value(n) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY file_name) AS n FROM records)
WHERE reject_reason IS NOT NULL
GROUP BY file_name, reject_reason
"""

QUERY_COUNTS_SQL = _PARSED + "SELECT query, count(*) AS cnt FROM searches GROUP BY query"

USER_QUERY_COUNTS_SQL = _PARSED + """
SELECT user_id, query, count(*) AS cnt FROM searches GROUP BY user_id, query
"""

ACTIVE_USERS_SQL = _PARSED + "SELECT DISTINCT user_id FROM searches"

QUERY_USER_REACH_SQL = _PARSED + """
SELECT query, count(*) AS cnt, count(DISTINCT user_id) AS users FROM searches GROUP BY query
"""

USER_PROFILES_SQL = _PARSED + """
SELECT user_id, map_from_entries(list((query, cnt) ORDER BY query)) AS queries
FROM (SELECT user_id, query, count(*) AS cnt FROM searches GROUP BY user_id, query)
GROUP BY user_id
"""

HOT_QUERIES_SQL = _PARSED + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, query DESC) AS INTEGER) AS pos, query, cnt
FROM (SELECT query, count(*) AS cnt FROM searches GROUP BY query)
QUALIFY pos <= 101
"""

PERSONA_SQL = _PARSED + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, query DESC) AS INTEGER) AS pos, query, cnt
FROM (SELECT query, count(*) AS cnt FROM searches WHERE user_id = '0917264358801234' GROUP BY query)
QUALIFY pos <= 11
"""

PERSONAS_SQL = _PARSED + """
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, query DESC) AS INTEGER) AS pos,
       query, cnt
FROM (SELECT user_id, query, count(*) AS cnt FROM searches GROUP BY user_id, query)
QUALIFY pos <= 11
"""

USER_PAGE_SQL = _PARSED + """
, n AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) AS rn, count(*) OVER () AS total
  FROM (SELECT DISTINCT user_id FROM searches)
)
SELECT CAST(rn - 20 AS INTEGER) AS pos, user_id, TRUE AS has_prev, total > 30 AS has_next
FROM n WHERE rn BETWEEN 21 AND 30
"""

DAILY_HOT_QUERIES_SQL = _PARSED + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, query DESC) AS INTEGER) AS pos,
       query, cnt
FROM (SELECT TRY_CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS day,
             query, count(*) AS cnt
      FROM searches GROUP BY 1, 2)
QUALIFY pos <= 101
"""

QUERY_RANK_CLICKS_SQL = _PARSED + """
SELECT query, url_rank, count(*) AS clicks,
       count(*) / sum(count(*)) OVER (PARTITION BY query) AS share
FROM searches GROUP BY query, url_rank
"""

CLEAN_LEXICON_SQL = r"""
SELECT w AS word, count(*) AS entries
FROM (SELECT regexp_replace(word, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS w FROM lexicon)
WHERE w <> '' GROUP BY w
"""

# Event time: the latest date-time at or before the end of the file's hour
# whose clock reads the time field.
_TIMED = _PARSED + r"""
, fh AS (
  SELECT *, CASE WHEN regexp_matches(file_name, '/[0-9]{4}-[0-9]{2}-[0-9]{2}/clicks-([01][0-9]|2[0-3])\.log$')
              THEN TRY_CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE)
                   + to_hours(CAST(regexp_extract(file_name, 'clicks-([0-9]{2})\.log$', 1) AS INTEGER))
            END AS file_hour,
         CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
                   + CAST(substr(time, 7, 2) AS INTEGER) END AS secs
  FROM searches
), timed AS (
  SELECT *, CASE WHEN file_hour IS NOT NULL AND secs IS NOT NULL THEN
              CASE WHEN CAST(CAST(file_hour + INTERVAL 3599 SECOND AS DATE) AS TIMESTAMP) + to_seconds(secs)
                        <= file_hour + INTERVAL 3599 SECOND
                   THEN CAST(CAST(file_hour + INTERVAL 3599 SECOND AS DATE) AS TIMESTAMP) + to_seconds(secs)
                   ELSE CAST(CAST(file_hour + INTERVAL 3599 SECOND AS DATE) AS TIMESTAMP) + to_seconds(secs)
                        - INTERVAL 1 DAY END END AS event_time
  FROM fh
)
"""

LATE_LINES_SQL = _TIMED + """
SELECT file_name, count(*) AS late,
       max(CAST(floor(epoch(file_hour - event_time) / 60) AS BIGINT)) AS max_minutes
FROM timed WHERE event_time < file_hour GROUP BY file_name
"""

HOURLY_QUERY_COUNTS_SQL = _TIMED + """
SELECT date_trunc('hour', event_time) AS hour, query, count(*) AS cnt
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

USER_SESSIONS_SQL = _TIMED + """
, g AS (
  SELECT user_id, event_time, query,
         CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM timed WHERE event_time IS NOT NULL
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS clicks, count(DISTINCT query) AS queries
FROM s GROUP BY user_id, sid
"""
