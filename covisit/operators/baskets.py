"""Baskets: each user's distinct items, and the basket-size filter.

Skew: a crawler can hold a large share of all rows.  Repeats are removed first
with a shuffle keyed on (user, item), which spreads a hot user over all
reducers and leaves it at most one row per distinct item.  The basket size is
then a window count over those rows, partitioned by user (the window spills
to disk for very large groups), and only users inside the limits go on to
have their items collected, so no task ever builds an oversized basket.  The
collect reuses the window's partitioning, so the filter costs one shuffle and
no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.columns import BASKET_SIZE, ITEM, ITEMS, USER


def distinct_interactions(interactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``(*by, user_id, item_id)``; null ids dropped."""
    return (
        interactions.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
        .select(*by, USER, ITEM)
        .distinct()
    )


def basket_sizes(distinct_ui: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, user_id, basket_size)`` from distinct interactions."""
    return distinct_ui.groupBy(*by, USER).agg(F.count(F.lit(1)).alias(BASKET_SIZE))


def eligible_interactions(
    distinct_ui: DataFrame,
    min_items: int,
    max_items: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Distinct interactions of users whose basket size is within the limits.

    A user over ``max_items`` is removed whole, never truncated.  Its rows beyond
    ``max_items + 1`` are dropped before the shuffle: they can't change that.
    """
    number = F.row_number().over(Window.partitionBy(*by, USER).orderBy(ITEM))
    distinct_ui = distinct_ui.withColumn("_number", number).where(F.col("_number") <= max_items + 1).drop("_number")
    size = F.count(F.lit(1)).over(Window.partitionBy(*by, USER))
    return (
        distinct_ui.withColumn(BASKET_SIZE, size)
        .where(F.col(BASKET_SIZE).between(min_items, max_items))
        .drop(BASKET_SIZE)
    )


def collect_baskets(distinct_ui: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, user_id, items)`` with items sorted in UTF-8 byte order."""
    return distinct_ui.groupBy(*by, USER).agg(F.sort_array(F.collect_list(ITEM)).alias(ITEMS))


def baskets(interactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every user's complete basket, with no size limit."""
    return collect_baskets(distinct_interactions(interactions, by), by)


def eligible_baskets(
    interactions: DataFrame,
    min_items: int,
    max_items: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Baskets of users with ``min_items`` to ``max_items`` distinct items."""
    return collect_baskets(eligible_interactions(distinct_interactions(interactions, by), min_items, max_items, by), by)
