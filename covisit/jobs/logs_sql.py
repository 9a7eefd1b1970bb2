"""Reference SQL (DuckDB) for the jobs in ``logs``: log lines, pair files, served files, refreshes."""

from covisit.jobs.related_sql import LOG_FIELDS, LOG_INTERACTIONS, PAIR_EVENTS, PAIR_TOTALS, SERVED_RECORDS, chain, records

READ_LOG_LINES = "SELECT log_day, line FROM view_lines"

READ_LOG_DAY = "SELECT line FROM view_lines WHERE log_day = '20250316'"

CLEAN_LOG_INTERACTIONS = LOG_INTERACTIONS

QUARANTINE_MALFORMED_LOG_LINES = f"SELECT log_day, line, CAST(fields AS INTEGER) AS fields FROM ({LOG_FIELDS}) WHERE fields <> 3"

READ_PAIR_LINES = PAIR_EVENTS

WRITE_PAIR_LINES_ROUNDTRIP = PAIR_TOTALS

PAIR_EVENTS_TO_PAIR_COUNTS = PAIR_TOTALS

WRITE_DAY_RECORDS = f"SELECT out_day, key, value FROM ({SERVED_RECORDS}) WHERE out_day = '20250320'"

READ_SERVED_LISTS = f"""
WITH r AS ({SERVED_RECORDS}),
e AS (
  SELECT out_day, CASE WHEN starts_with(key, 'delivrela_') THEN substr(key, 11) ELSE key END AS item_id,
    unnest(string_split(value, ',')) AS entry, generate_subscripts(string_split(value, ','), 1) AS pos
  FROM r
)
SELECT out_day, item_id, regexp_extract(entry, '^(.*):([^:]*)$', 1) AS neighbor_id,
  CAST(regexp_extract(entry, '^(.*):([^:]*)$', 2) AS BIGINT) AS score, CAST(pos AS INTEGER) AS "rank"
FROM e"""

SERVED_LIST_DAY_CHANGES = f"""
WITH r AS ({SERVED_RECORDS}),
o AS (SELECT key, value FROM r WHERE out_day = '20250330'),
n AS (SELECT key, value FROM r WHERE out_day = '20250331')
SELECT coalesce(o.key, n.key) AS key,
  CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.key = n.key
WHERE o.key IS NULL OR n.key IS NULL OR o.value <> n.value"""

REFRESH_DAY_INTERACTIONS = f"SELECT user_id, item_id FROM ({LOG_INTERACTIONS}) WHERE log_day = '20250315'"

DAILY_RELATED_JOBS_REFRESH = records(REFRESH_DAY_INTERACTIONS)

STAGED_REFRESH_RESUME = DAILY_RELATED_JOBS_REFRESH

LOG_DAY_TO_PAIR_EVENTS = chain(REFRESH_DAY_INTERACTIONS) + """
SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(1 AS BIGINT) AS weight
FROM kept k JOIN seen a ON a.user_id = k.user_id JOIN seen b ON b.user_id = a.user_id AND a.item_id < b.item_id"""

PAIR_COUNTS_TO_SERVED_LISTS = f"""
WITH t AS ({PAIR_TOTALS}),
e AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, score FROM t WHERE score >= 3
  UNION ALL SELECT item_b, item_a, score FROM t WHERE score >= 3
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbor_id) AS rk FROM e
)
SELECT 'delivrela_' || item_id AS key, string_agg(neighbor_id || ':' || CAST(score AS VARCHAR), ',' ORDER BY rk) AS value
FROM r WHERE rk <= 100 GROUP BY item_id"""

BACKFILL_ALL_DAYS = records(
    f"SELECT log_day AS out_day, user_id, item_id FROM ({LOG_INTERACTIONS})", by=("out_day",)
)

_DAILY = chain(f"SELECT log_day, user_id, item_id FROM ({LOG_INTERACTIONS})", by=("log_day",))

BASKET_SIZE_DISTRIBUTION = _DAILY + """,
sizes AS (SELECT log_day, user_id, count(*) AS n FROM seen GROUP BY ALL)
SELECT log_day, CAST(n AS BIGINT) AS basket_size, CAST(count(*) AS BIGINT) AS cookies FROM sizes GROUP BY ALL"""

HYPERACTIVE_COOKIES = f"""
WITH v AS ({LOG_INTERACTIONS}),
s AS (SELECT log_day, user_id, count(DISTINCT item_id) AS n, count(*) AS lines FROM v GROUP BY ALL)
SELECT log_day, user_id, CAST(n AS BIGINT) AS distinct_items, CAST(lines AS BIGINT) AS valid_lines FROM s WHERE n > 99"""

JOB_SUPPORT_COUNTS = _DAILY + """
SELECT s.log_day, s.item_id, CAST(count(*) AS BIGINT) AS eligible_users
FROM seen s JOIN kept k ON s.log_day = k.log_day AND s.user_id = k.user_id GROUP BY ALL"""

REFRESH_RUN_STATS = _DAILY + f""",
lines AS (
  SELECT log_day, count(*) AS lines, count(*) FILTER (WHERE fields = 3) AS valid_lines FROM ({LOG_FIELDS}) GROUP BY ALL
),
sizes AS (SELECT log_day, user_id, count(*) AS n FROM seen GROUP BY ALL),
us AS (
  SELECT log_day, count(*) AS users, count(*) FILTER (WHERE n < 2) AS under_min, count(*) FILTER (WHERE n > 99) AS over_max,
    sum(CASE WHEN n BETWEEN 2 AND 99 THEN n * (n - 1) // 2 ELSE 0 END) AS pair_events
  FROM sizes GROUP BY ALL
),
ps AS (SELECT log_day, count(*) AS distinct_pairs, count(*) FILTER (WHERE score >= 3) AS supported_pairs FROM totals GROUP BY ALL),
partners AS (SELECT log_day, item_id, count(*) AS p FROM edges GROUP BY ALL),
ls AS (
  SELECT log_day, count(*) AS lists, count(*) FILTER (WHERE p > 100) AS lists_cut, sum(least(p, 100)) AS list_entries
  FROM partners GROUP BY ALL
)
SELECT l.log_day,
  CAST(l.lines AS BIGINT) AS lines, CAST(l.valid_lines AS BIGINT) AS valid_lines,
  CAST(coalesce(us.users, 0) AS BIGINT) AS users, CAST(coalesce(us.under_min, 0) AS BIGINT) AS under_min,
  CAST(coalesce(us.over_max, 0) AS BIGINT) AS over_max, CAST(coalesce(us.pair_events, 0) AS BIGINT) AS pair_events,
  CAST(coalesce(ps.distinct_pairs, 0) AS BIGINT) AS distinct_pairs, CAST(coalesce(ps.supported_pairs, 0) AS BIGINT) AS supported_pairs,
  CAST(coalesce(ls.lists, 0) AS BIGINT) AS lists, CAST(coalesce(ls.lists_cut, 0) AS BIGINT) AS lists_cut,
  CAST(coalesce(ls.list_entries, 0) AS BIGINT) AS list_entries
FROM lines l LEFT JOIN us USING (log_day) LEFT JOIN ps USING (log_day) LEFT JOIN ls USING (log_day)"""

SERVED_LIST_CHURN = f"""
WITH e AS ({READ_SERVED_LISTS}),
o AS (SELECT DISTINCT item_id, neighbor_id FROM e WHERE out_day = '20250330'),
n AS (SELECT DISTINCT item_id, neighbor_id FROM e WHERE out_day = '20250331'),
both_days AS (SELECT DISTINCT item_id FROM o INTERSECT SELECT DISTINCT item_id FROM n),
j AS (
  SELECT coalesce(o.item_id, n.item_id) AS item_id, o.neighbor_id IS NOT NULL AS in_old, n.neighbor_id IS NOT NULL AS in_new
  FROM o FULL OUTER JOIN n ON o.item_id = n.item_id AND o.neighbor_id = n.neighbor_id
)
SELECT item_id,
  CAST(count(*) FILTER (WHERE in_old AND in_new) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE NOT in_old) AS BIGINT) AS added,
  CAST(count(*) FILTER (WHERE NOT in_new) AS BIGINT) AS removed,
  count(*) FILTER (WHERE in_old AND in_new) / count(*) AS jaccard
FROM j WHERE item_id IN (SELECT item_id FROM both_days) GROUP BY item_id"""

CRAWLER_TRAFFIC_SHARE = f"""
WITH v AS ({LOG_INTERACTIONS}),
u AS (SELECT log_day, user_id, count(*) AS lines, count(DISTINCT item_id) AS n FROM v GROUP BY ALL)
SELECT log_day, CAST(sum(lines) AS BIGINT) AS valid_lines,
  CAST(sum(CASE WHEN n > 99 THEN lines ELSE 0 END) AS BIGINT) AS oversized_lines,
  CAST(count(*) FILTER (WHERE n > 99) AS BIGINT) AS oversized_users,
  sum(CASE WHEN n > 99 THEN lines ELSE 0 END) / sum(lines) AS oversized_share
FROM u GROUP BY log_day"""

RECOMMENDED_JOBS_PER_COOKIE = f"""
WITH e AS (SELECT item_id, neighbor_id, score FROM ({READ_SERVED_LISTS}) WHERE out_day = (SELECT max(out_day) FROM served_lists)),
seen AS (SELECT DISTINCT cookie_id, job_id FROM page_views WHERE cookie_id IS NOT NULL AND job_id IS NOT NULL),
kept AS (SELECT cookie_id FROM seen GROUP BY cookie_id HAVING count(*) <= 99),
c AS (
  SELECT s.cookie_id, e.neighbor_id AS job_id, CAST(sum(e.score) AS BIGINT) AS score
  FROM seen s JOIN kept USING (cookie_id) JOIN e ON e.item_id = s.job_id GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cookie_id ORDER BY score DESC, job_id) AS INTEGER) AS "rank"
  FROM c ANTI JOIN seen USING (cookie_id, job_id)
)
SELECT * FROM r WHERE "rank" <= 100"""

SERVED_LISTS_NEXT_DAY_HIT_RATE = f"""
WITH e AS (SELECT DISTINCT out_day, item_id, neighbor_id FROM ({READ_SERVED_LISTS})),
seen AS (
  SELECT DISTINCT strftime(CAST(view_ts AS DATE) - INTERVAL 1 DAY, '%Y%m%d') AS out_day, cookie_id, job_id
  FROM page_views WHERE cookie_id IS NOT NULL AND job_id IS NOT NULL
),
kept AS (SELECT out_day, cookie_id FROM seen GROUP BY ALL HAVING count(*) BETWEEN 2 AND 99),
c AS (
  SELECT DISTINCT s.out_day, s.cookie_id, s.job_id
  FROM seen s JOIN kept USING (out_day, cookie_id) JOIN e ON e.out_day = s.out_day AND e.item_id = s.job_id
),
h AS (
  SELECT DISTINCT c.out_day, c.cookie_id, c.job_id
  FROM c JOIN e ON e.out_day = c.out_day AND e.item_id = c.job_id
  JOIN seen o ON o.out_day = c.out_day AND o.cookie_id = c.cookie_id AND o.job_id = e.neighbor_id AND o.job_id <> c.job_id
),
n AS (SELECT out_day, count(*) AS chances FROM c GROUP BY ALL),
m AS (SELECT out_day, count(*) AS hits FROM h GROUP BY ALL)
SELECT d.out_day, CAST(coalesce(chances, 0) AS BIGINT) AS chances, CAST(coalesce(hits, 0) AS BIGINT) AS hits,
  coalesce(hits, 0) / nullif(chances, 0) AS hit_rate
FROM (SELECT DISTINCT out_day FROM served_lists) d LEFT JOIN n USING (out_day) LEFT JOIN m USING (out_day)"""

PAIR_FILE_COMPACTION = r"""
WITH f AS (
  SELECT log_day, string_split(regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':+$', ''), ':') AS f
  FROM stage_pair_lines
)
SELECT log_day, f[1] AS item_a, f[2] AS item_b,
  CAST(sum(CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT)) AS BIGINT) AS score
FROM f WHERE len(f) = 3 GROUP BY ALL"""
