"""Reference SQL (DuckDB) for the jobs in ``insights``."""

from covisit.jobs.related_sql import chain
from covisit.jobs.views_sql import COOKIE_JOBS

POPULARITY_CORRECTED_RELATED_JOBS = chain(COOKIE_JOBS) + """,
holders AS (SELECT item_id, count(*) AS n FROM seen JOIN kept USING (user_id) GROUP BY item_id),
s AS (
  SELECT e.*, e.score / (a.n + b.n - e.score) AS similarity
  FROM edges e JOIN holders a ON a.item_id = e.item_id JOIN holders b ON b.item_id = e.neighbor_id
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS "rank" FROM s)
SELECT * FROM r WHERE "rank" <= 100"""

NEXT_JOBS_VIEWED = chain(COOKIE_JOBS) + """,
v AS (
  SELECT DISTINCT p.cookie_id, p.job_id, p.view_ts, p.view_id FROM page_views p JOIN kept ON p.cookie_id = kept.user_id WHERE p.job_id IS NOT NULL
),
o AS (SELECT *, lead(job_id) OVER w AS next_id, lead(view_ts) OVER w AS next_ts FROM v WINDOW w AS (PARTITION BY cookie_id ORDER BY view_ts, view_id)),
m AS (
  SELECT job_id AS item_id, next_id, CAST(count(DISTINCT cookie_id) AS BIGINT) AS score
  FROM o WHERE next_id <> job_id AND next_ts <= view_ts + INTERVAL 30 MINUTE GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, next_id) AS INTEGER) AS "rank" FROM m WHERE score >= 3)
SELECT * FROM r WHERE "rank" <= 100"""

SERVED_LIST_COVERAGE_BY_HOUR = """
WITH k AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS key, CAST(strptime(out_day, '%Y%m%d') AS TIMESTAMP) + INTERVAL 27 HOUR AS set_at FROM served_lists
),
v AS (SELECT DISTINCT view_id, job_id, view_ts FROM page_views WHERE job_id IS NOT NULL),
s AS (
  SELECT v.view_id FROM v SEMI JOIN k ON k.key = 'delivrela_' || v.job_id AND v.view_ts >= k.set_at AND v.view_ts < k.set_at + INTERVAL 10 HOUR
)
SELECT date_trunc('hour', view_ts) AS view_hour, count(*) AS views, count(s.view_id) AS served_views, count(s.view_id) / count(*) AS served_share
FROM v LEFT JOIN s USING (view_id) GROUP BY ALL"""

_SETTING = """
lists_{m} AS (
  WITH kept AS (SELECT cookie_id FROM past GROUP BY cookie_id HAVING count(*) BETWEEN 2 AND {m}),
  p AS (SELECT * FROM past JOIN kept USING (cookie_id)),
  s AS (
    SELECT a.job_id AS item_id, b.job_id AS neighbor_id, count(*) AS score
    FROM p a JOIN p b ON a.cookie_id = b.cookie_id AND a.job_id <> b.job_id GROUP BY ALL HAVING count(*) >= 2
  )
  SELECT {m} AS max_items, min_support, item_id, neighbor_id FROM s JOIN supports ON score >= min_support
  QUALIFY row_number() OVER (PARTITION BY min_support, item_id ORDER BY score DESC, neighbor_id) <= 100
)"""

THRESHOLD_BACKTEST = f"""
WITH seen AS (SELECT * FROM page_views WHERE cookie_id IS NOT NULL AND job_id IS NOT NULL),
past AS (SELECT DISTINCT cookie_id, job_id FROM seen WHERE view_ts < TIMESTAMP '2025-03-25'),
supports AS (SELECT unnest([2, 3, 5, 10]) AS min_support),
{",".join(_SETTING.format(m=m) for m in (20, 50, 99))},
lists AS (SELECT * FROM lists_20 UNION ALL SELECT * FROM lists_50 UNION ALL SELECT * FROM lists_99),
later AS (SELECT DISTINCT CAST(view_ts AS DATE) AS d, cookie_id, job_id FROM seen WHERE view_ts >= TIMESTAMP '2025-03-25'),
t AS (SELECT * FROM later JOIN (SELECT d, cookie_id FROM later GROUP BY ALL HAVING count(*) BETWEEN 2 AND 99) USING (d, cookie_id)),
sizes AS (SELECT max_items, min_support, count(DISTINCT item_id) AS lists, count(*) AS entries FROM lists GROUP BY ALL),
listed AS (
  SELECT max_items, min_support, count(*) AS listed_visits
  FROM t JOIN (SELECT DISTINCT max_items, min_support, item_id FROM lists) l ON l.item_id = t.job_id GROUP BY ALL
),
hit AS (
  SELECT max_items, min_support, count(*) AS hits FROM (
    SELECT DISTINCT max_items, min_support, a.d, a.cookie_id, a.job_id
    FROM t a JOIN t b ON a.d = b.d AND a.cookie_id = b.cookie_id JOIN lists l ON l.item_id = a.job_id AND l.neighbor_id = b.job_id
  ) GROUP BY ALL
)
SELECT max_items, min_support, CAST(coalesce(lists, 0) AS BIGINT) AS lists, CAST(coalesce(entries, 0) AS BIGINT) AS entries,
  (SELECT count(*) FROM t) AS visits, CAST(coalesce(listed_visits, 0) AS BIGINT) AS listed_visits, CAST(coalesce(hits, 0) AS BIGINT) AS hits
FROM (SELECT unnest([20, 50, 99]) AS max_items) CROSS JOIN supports
LEFT JOIN sizes USING (max_items, min_support) LEFT JOIN listed USING (max_items, min_support) LEFT JOIN hit USING (max_items, min_support)"""
