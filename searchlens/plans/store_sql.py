"""Reference SQL (DuckDB dialect) for the store jobs in ``searchlens.plans.store``."""

STORE_VIEWS_SQL = """
SELECT CASE db WHEN 0 THEN 'user_query_counts' WHEN 1 THEN 'term_user_counts'
               ELSE 'query_counts' END AS view,
       zkey, member, CAST(score AS BIGINT) AS cnt
FROM store_dump WHERE db IN (0, 1, 2)
"""

HOT_QUERIES_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, member DESC) AS INTEGER) AS pos,
       member AS query, score
FROM store_dump WHERE db = 2 AND zkey = 'hotwordlist'
QUALIFY pos <= 101
"""

STORE_PERSONAS_SQL = """
SELECT zkey AS user_id,
       CAST(row_number() OVER (PARTITION BY zkey ORDER BY score DESC, member DESC) AS INTEGER) AS pos,
       member AS query, score
FROM store_dump WHERE db = 0
QUALIFY pos <= 11
"""

# The raw value of the first parameter with the given name.
_PARAM = """
(SELECT CASE WHEN p IS NULL THEN NULL WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1)
             ELSE '' END
 FROM (SELECT list_filter(string_split(query_string, '&'),
                          lambda x: CASE WHEN strpos(x, '=') > 0 THEN substr(x, 1, strpos(x, '=') - 1)
                                    ELSE x END = '{name}')[1] AS p))
"""

PERSONA_PAGE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, {_PARAM.format(name='key')} AS user_id
  FROM page_requests WHERE path = '/persona.lsp'
), top AS (
  SELECT zkey AS user_id,
         row_number() OVER (PARTITION BY zkey ORDER BY score DESC, member DESC) AS pos,
         member AS query, score
  FROM store_dump WHERE db = 0
  QUALIFY pos <= 11
)
SELECT r.request_id, r.user_id, CAST(t.pos AS INTEGER) AS pos, t.query, t.score
FROM r JOIN top t ON r.user_id = t.user_id
WHERE r.user_id <> ''
"""

USER_LIST_PAGE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, {_PARAM.format(name='pageindex')} AS v
  FROM page_requests WHERE path = '/index.lsp'
), p AS (
  SELECT request_id,
         CASE WHEN v IS NULL OR v = '' THEN 1
              WHEN regexp_full_match(trim(v, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                     '[+-]?[0-9]+')
              THEN CASE WHEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                                      AS HUGEINT) < 1 THEN 1
                        ELSE TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                                      AS HUGEINT) END
         END AS page
  FROM r
), u AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) AS n, count(*) OVER () AS total
  FROM (SELECT DISTINCT zkey AS user_id FROM store_dump WHERE db = 0)
)
SELECT p.request_id, CAST(p.page AS BIGINT) AS page, CAST(u.n - (p.page - 1) * 10 AS INTEGER) AS pos,
       u.user_id, p.page > 1 AS has_prev, u.total > p.page * 10 AS has_next
FROM p JOIN u ON u.n > (p.page - 1) * 10 AND u.n <= p.page * 10
"""

STORE_CONSISTENCY_CHECK_SQL = """
WITH h AS (SELECT member AS query, score FROM store_dump WHERE db = 2 AND zkey = 'hotwordlist'),
u AS (SELECT member AS query, sum(score) AS s FROM store_dump WHERE db = 0 GROUP BY member)
SELECT coalesce(h.query, u.query) AS query, coalesce(h.score, 0) AS hot_score,
       coalesce(u.s, 0) AS user_sum
FROM h FULL OUTER JOIN u ON h.query = u.query
WHERE coalesce(h.score, 0) <> coalesce(u.s, 0)
"""
