"""Reference SQL (DuckDB dialect) for the topic jobs in ``searchlens.plans.topic``.

Strict envelopes are checked with DuckDB's own JSON reader: the payload must
be valid JSON, an object, and name ``message`` exactly once at the top level.
"""

from searchlens.plans.logs_sql import parsed_lines_cte

_RECORDS = "SELECT * FROM topic_records WHERE topic = 'clicklog'"

READ_TOPIC_SQL = f"""
SELECT partition, "offset", "timestamp", value FROM ({_RECORDS})
"""

TOPIC_PAYLOADS_SQL = f"""
SELECT partition, "offset", decode(value) AS payload FROM ({_RECORDS})
"""

_STRICT = """
CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND len(list_filter(json_keys(payload), lambda k: k = '{name}')) = 1
     THEN payload END
"""

# The unwrapped line: the top-level string member 'message' of a strict object.
_UNWRAPPED = f"""
SELECT partition, "offset", payload,
       CASE WHEN json_type(obj, '$.message') = 'VARCHAR' THEN json_extract_string(obj, '$.message') END AS line
FROM (SELECT *, {_STRICT.format(name='message')} AS obj
      FROM (SELECT partition, "offset", decode(value) AS payload FROM ({_RECORDS})))
"""

UNWRAP_ENVELOPES_SQL = f"""
SELECT partition, "offset", line FROM ({_UNWRAPPED})
"""

REJECTED_ENVELOPES_SQL = parsed_lines_cte(_UNWRAPPED, 'partition, "offset", payload') + """
SELECT partition, "offset", payload, reject_reason FROM records WHERE reject_reason IS NOT NULL
"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH k AS (
  SELECT json_extract_string(obj, '$.source') AS source,
         CAST(json_extract(obj, '$.offset') AS BIGINT) AS file_offset, "timestamp"
  FROM (SELECT *, {_STRICT.format(name='offset')} AS obj
        FROM (SELECT "timestamp", decode(value) AS payload FROM ({_RECORDS})))
  WHERE json_type(obj, '$.source') = 'VARCHAR'
    AND json_type(obj, '$.offset') IN ('BIGINT', 'UBIGINT')
    AND len(list_filter(json_keys(obj), lambda k: k = 'source')) = 1
)
SELECT source, file_offset, count(*) AS copies, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM k GROUP BY source, file_offset HAVING count(*) >= 2
"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT file_name AS source, regexp_replace(line, '[\\r\\n]+$', '') AS message, count(*) AS n
  FROM click_lines
  WHERE suffix(file_name, '.log')
    AND TRY_CAST(regexp_extract(file_name, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]*$', 1) AS DATE)
        >= DATE '2026-12-08'
  GROUP BY 1, 2
), t AS (
  SELECT json_extract_string(obj, '$.source') AS source,
         json_extract_string(obj, '$.message') AS message, count(*) AS n
  FROM (SELECT {_STRICT.format(name='message')} AS obj
        FROM (SELECT decode(value) AS payload FROM ({_RECORDS})))
  WHERE json_type(obj, '$.source') = 'VARCHAR' AND json_type(obj, '$.message') = 'VARCHAR'
    AND len(list_filter(json_keys(obj), lambda k: k = 'source')) = 1
  GROUP BY 1, 2
)
SELECT coalesce(f.source, t.source) AS source, coalesce(f.message, t.message) AS message,
       coalesce(f.n, 0) AS in_files, coalesce(t.n, 0) AS in_topic
FROM f FULL OUTER JOIN t ON f.source = t.source AND f.message = t.message
WHERE coalesce(f.n, 0) <> coalesce(t.n, 0)
"""
