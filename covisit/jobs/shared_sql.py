"""Reference SQL (DuckDB) for the jobs in ``shared``: related items over order and event tables."""

from covisit.jobs.related_sql import records, top_k

CUSTOMER_PARTS = (
    "SELECT o_custkey AS user_id, CAST(l_partkey AS VARCHAR) AS item_id "
    "FROM lineitem JOIN orders ON l_orderkey = o_orderkey"
)

RELATED_PARTS_BY_CUSTOMER = top_k(CUSTOMER_PARTS)

CUSTOMER_PART_SERVING_RECORDS = records(CUSTOMER_PARTS)

RELATED_PARTS_BY_ORDER = top_k("SELECT l_orderkey AS user_id, CAST(l_partkey AS VARCHAR) AS item_id FROM lineitem")

RELATED_PARTS_BY_SUPPLIER = top_k("SELECT l_suppkey AS user_id, CAST(l_partkey AS VARCHAR) AS item_id FROM lineitem")

RELATED_EVENT_TYPES_ONE_DAY = top_k(
    "SELECT user_id, event_type AS item_id FROM events "
    "WHERE ts >= TIMESTAMP '2024-01-15 00:00:00' AND ts < TIMESTAMP '2024-01-16 00:00:00'"
)

RELATED_PROP_KEYS_BY_USER = top_k(
    "SELECT user_id, json_extract_string(TRY_CAST(props AS JSON), '$.k') AS item_id FROM events"
)
