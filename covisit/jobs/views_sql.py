"""Reference SQL (DuckDB) for the jobs in ``views``: the related-jobs stages over all page_views."""

from covisit.jobs.related_sql import chain, records, top_k

COOKIE_JOBS = "SELECT cookie_id AS user_id, job_id AS item_id FROM page_views"

USER_BASKETS = chain(COOKIE_JOBS) + "\nSELECT user_id, list_sort(list(item_id)) AS items FROM seen GROUP BY user_id"

ELIGIBLE_BASKETS = chain(COOKIE_JOBS) + """
SELECT s.user_id, list_sort(list(s.item_id)) AS items FROM seen s JOIN kept k ON s.user_id = k.user_id GROUP BY s.user_id"""

BASKET_ITEM_PAIRS = chain(COOKIE_JOBS) + """
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b
FROM kept k JOIN seen a ON a.user_id = k.user_id JOIN seen b ON b.user_id = a.user_id AND a.item_id < b.item_id"""

PAIR_TOTALS = chain(COOKIE_JOBS) + "\nSELECT item_a, item_b, score FROM totals"

SUPPORTED_PAIRS = chain(COOKIE_JOBS) + "\nSELECT item_a, item_b, score FROM totals WHERE score >= 3"

MIRRORED_EDGES = chain(COOKIE_JOBS) + "\nSELECT item_id, neighbor_id, score FROM edges"

RANKED_NEIGHBORS = chain(COOKIE_JOBS) + '\nSELECT item_id, neighbor_id, score, "rank" FROM ranked'

TOP_K_NEIGHBORS = top_k(COOKIE_JOBS, k=10)

NEIGHBOR_LISTS = chain(COOKIE_JOBS) + """
SELECT item_id, list(struct_pack("rank" := "rank", neighbor_id := neighbor_id, score := score) ORDER BY "rank") AS neighbors
FROM ranked WHERE "rank" <= 100 GROUP BY item_id"""

SERVING_RECORDS = records(COOKIE_JOBS)

RELATED_JOBS_ALL_VIEWS = top_k(COOKIE_JOBS)

RELATED_JOBS_CUSTOM_THRESHOLDS = top_k(COOKIE_JOBS, k=20, min_items=3, max_items=49, min_support=5)
