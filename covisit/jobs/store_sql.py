"""Reference SQL (DuckDB) for the jobs in ``store``: the key-value store snapshot."""

from covisit.jobs.logs_sql import BACKFILL_ALL_DAYS
from covisit.jobs.related_sql import SERVED_RECORDS

_LIVE = "(ttl_seconds IS NULL OR set_at + to_seconds(ttl_seconds) > TIMESTAMP '2025-04-01 06:00:00')"

STORE_KEYS_LEFT_TO_EXPIRE = f"""
WITH latest AS (SELECT key FROM ({SERVED_RECORDS}) WHERE out_day = '20250331')
SELECT store_key, set_at + to_seconds(ttl_seconds) AS expires_at FROM store_snapshot
WHERE starts_with(store_key, 'delivrela_') AND {_LIVE} AND store_key NOT IN (SELECT key FROM latest)"""

STORE_UPSERT_WITH_EXPIRY = f"""
WITH latest AS (SELECT key, value FROM ({SERVED_RECORDS}) WHERE out_day = '20250331')
SELECT store_key, store_value, set_at, ttl_seconds FROM store_snapshot
WHERE {_LIVE} AND store_key NOT IN (SELECT key FROM latest)
UNION ALL
SELECT key, value, TIMESTAMP '2025-04-01 06:00:00', CAST(36000 AS INTEGER) FROM latest"""


RELATED_JOBS_BACKFILL_WITH_STORE = f"""
WITH r AS ({BACKFILL_ALL_DAYS}),
newest AS (SELECT key, value FROM r WHERE out_day = (SELECT max(log_day) FROM view_lines)),
live AS (SELECT store_key, store_value FROM store_snapshot WHERE {_LIVE})
SELECT r.out_day, r.key, r.value, coalesce(n.value, l.store_value) AS store_value
FROM r LEFT JOIN newest n ON n.key = r.key LEFT JOIN live l ON l.store_key = r.key"""
