"""Reference SQL (DuckDB) for the jobs in ``streams``: each stream's final result as a batch query."""

from covisit.jobs.related_sql import LOG_INTERACTIONS, chain, top_k

STREAMING_LOG_LINE_INGEST = LOG_INTERACTIONS

STREAMING_BASKET_SIZES = """
SELECT log_day, cookie_id, CAST(count(DISTINCT job_id) AS BIGINT) AS distinct_jobs
FROM page_views WHERE cookie_id IS NOT NULL AND job_id IS NOT NULL GROUP BY ALL"""

STREAMING_HYPERACTIVE_COOKIE_ALERTS = """
WITH f AS (
  SELECT CAST(view_ts AS DATE) AS view_day, cookie_id, job_id, min(view_ts) AS first_ts
  FROM page_views WHERE cookie_id IS NOT NULL AND job_id IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY view_day, cookie_id ORDER BY first_ts) AS n FROM f)
SELECT view_day, cookie_id, first_ts AS alert_ts FROM r WHERE n = 100"""

_BY_DAY = "SELECT CAST(view_ts AS DATE) AS view_day, cookie_id AS user_id, job_id AS item_id FROM page_views"

STREAMING_PAIR_COUNTS = chain(_BY_DAY, by=("view_day",)) + "\nSELECT view_day, item_a, item_b, score FROM totals"

PAIR_COUNTS_WITH_RETENTION = (
    chain(
        _BY_DAY + " WHERE date_diff('day', CAST(view_ts AS DATE), strptime(log_day, '%Y%m%d')::DATE) <= 3",
        by=("view_day",),
    )
    + "\nSELECT view_day, item_a, item_b, score FROM totals"
)

STREAMING_DAILY_RELATED_JOBS = top_k(_BY_DAY, by=("view_day",))
