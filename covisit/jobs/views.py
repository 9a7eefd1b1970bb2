"""Related jobs over the whole typed view table, stage by stage.

Each job exposes one stage of the computation over all of page_views, so a
data team can inspect baskets, pairs, totals and lists separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covisit.config import MAX_ITEMS, MIN_ITEMS, MIN_SUPPORT, TOP_K
from covisit.jobs.tables import page_view_interactions
from covisit.operators.baskets import baskets, eligible_baskets as _eligible_baskets
from covisit.operators.columns import ITEM, ITEM_A, ITEM_B, ITEMS, NEIGHBOR, RANK, SCORE, USER
from covisit.operators.neighbors import mirror, neighbor_lists as _neighbor_lists, serving_records as _serving_records
from covisit.operators.pairs import basket_pairs
from covisit.plans import related


def user_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cookie's complete basket of distinct jobs, sorted, over all views."""
    return baskets(page_view_interactions(spark, tables_dir)).select(USER, ITEMS)


def eligible_baskets(spark: SparkSession, tables_dir: str, min_items: int = MIN_ITEMS, max_items: int = MAX_ITEMS) -> DataFrame:
    """Baskets of cookies with 2 to 99 distinct jobs; others removed whole."""
    return _eligible_baskets(page_view_interactions(spark, tables_dir), min_items, max_items).select(USER, ITEMS)


def basket_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of distinct jobs of every eligible cookie."""
    return basket_pairs(related.eligible(page_view_interactions(spark, tables_dir))).select(USER, ITEM_A, ITEM_B)


def pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cookies per unordered job pair, no support threshold."""
    return related.pair_totals(page_view_interactions(spark, tables_dir)).select(ITEM_A, ITEM_B, SCORE)


def supported_pairs(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Job pairs viewed together by at least three eligible cookies."""
    return related.supported_totals(page_view_interactions(spark, tables_dir), min_support=min_support).select(ITEM_A, ITEM_B, SCORE)


def mirrored_edges(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Supported pairs as directed edges in both directions."""
    return mirror(related.supported_totals(page_view_interactions(spark, tables_dir), min_support=min_support))


def ranked_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every supported edge with its rank among the job's partners, uncut."""
    return related.ranked_edges(page_view_interactions(spark, tables_dir)).select(ITEM, NEIGHBOR, SCORE, RANK)


def top_k_neighbors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each job's k best-ranked partners (k = 10)."""
    return related.related_items(page_view_interactions(spark, tables_dir), k=k)


def neighbor_lists(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each job's top 100 partners as one ordered array."""
    ranked = related.related_items(page_view_interactions(spark, tables_dir), k=k)
    return _neighbor_lists(ranked)


def serving_records(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Store key and packed 'id:score' value per job."""
    ranked = related.related_items(page_view_interactions(spark, tables_dir), k=k)
    return _serving_records(_neighbor_lists(ranked))


def related_jobs_all_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's top 100 related jobs over all of page_views."""
    return related.related_items(page_view_interactions(spark, tables_dir))


def related_jobs_custom_thresholds(
    spark: SparkSession,
    tables_dir: str,
    min_items: int = 3,
    max_items: int = 49,
    min_support: int = 5,
    k: int = 20,
) -> DataFrame:
    """Related jobs over all views with caller-set basket limits, support and list length."""
    return related.related_items(page_view_interactions(spark, tables_dir), min_items, max_items, min_support, k)
