"""Reference SQL (DuckDB) for the jobs in ``windows``: time slices and windowed related jobs."""

from covisit.jobs.related_sql import chain, top_k

DAY_SLICE = """
SELECT *, '20250315' AS day_key FROM page_views
WHERE view_ts >= TIMESTAMP '2025-03-15 00:00:00' AND view_ts < TIMESTAMP '2025-03-16 00:00:00'"""

HOUR_SLICE = """
SELECT *, '2025031522' AS hour_key, 22 AS hour_of_day FROM page_views
WHERE view_ts >= TIMESTAMP '2025-03-15 22:00:00' AND view_ts < TIMESTAMP '2025-03-15 23:00:00'"""

# Whole seconds of each time (fraction dropped), difference divided by 3600 toward zero.
AGE_HOURS = (
    "CAST(trunc((epoch(TIMESTAMP '2025-03-16 00:00:00') - floor(epoch(view_ts))) / 3600) AS BIGINT)"
)

INTERACTION_AGE = f"SELECT view_id, view_ts, {AGE_HOURS} AS age_hours FROM page_views"

RELATED_JOBS_BY_VIEW_DAY = top_k(
    "SELECT cookie_id AS user_id, job_id AS item_id FROM page_views "
    "WHERE view_ts >= TIMESTAMP '2025-03-15 00:00:00' AND view_ts < TIMESTAMP '2025-03-16 00:00:00'"
)

RELATED_JOBS_BY_LOG_DAY = top_k(
    "SELECT cookie_id AS user_id, job_id AS item_id FROM page_views WHERE log_day = '20250315'"
)

RELATED_JOBS_ONE_HOUR = top_k(
    "SELECT cookie_id AS user_id, job_id AS item_id FROM page_views "
    "WHERE view_ts >= TIMESTAMP '2025-03-15 20:00:00' AND view_ts < TIMESTAMP '2025-03-15 21:00:00'"
)

RELATED_JOBS_LAST_24_HOURS = top_k(
    f"SELECT cookie_id AS user_id, job_id AS item_id FROM page_views WHERE view_ts <= TIMESTAMP '2025-03-16 00:00:00' AND {AGE_HOURS} <= 24"
)

RELATED_JOBS_WEEK_WINDOW = top_k(
    "SELECT cookie_id AS user_id, job_id AS item_id FROM page_views "
    "WHERE view_ts >= TIMESTAMP '2025-03-09 00:00:00' AND view_ts < TIMESTAMP '2025-03-16 00:00:00'"
)

_DAILY = chain(
    "SELECT CAST(view_ts AS DATE) AS view_day, cookie_id AS user_id, job_id AS item_id FROM page_views "
    "WHERE view_ts >= TIMESTAMP '2025-03-09 00:00:00' AND view_ts < TIMESTAMP '2025-03-16 00:00:00'",
    by=("view_day",),
)

SUMMED_DAILY_PAIR_COUNTS = _DAILY + "\nSELECT item_a, item_b, CAST(sum(score) AS BIGINT) AS score FROM totals GROUP BY item_a, item_b"

RELATED_JOBS_FROM_SUMMED_DAYS = _DAILY + """,
summed AS (SELECT item_a, item_b, CAST(sum(score) AS BIGINT) AS score FROM totals GROUP BY item_a, item_b),
e AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, score FROM summed WHERE score >= 3
  UNION ALL SELECT item_b, item_a, score FROM summed WHERE score >= 3
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbor_id) AS INTEGER) AS "rank" FROM e
)
SELECT item_id, neighbor_id, score, "rank" FROM r WHERE "rank" <= 100"""

DEDUPE_PAGE_VIEWS = "SELECT DISTINCT ON (view_id) * FROM page_views"

LATE_VIEW_REPORT = """
SELECT CAST(view_ts AS DATE) AS view_day,
  CAST(date_diff('day', CAST(view_ts AS DATE), strptime(log_day, '%Y%m%d')::DATE) AS INTEGER) AS lag_days,
  CAST(count(DISTINCT view_id) AS BIGINT) AS views
FROM page_views GROUP BY ALL"""
