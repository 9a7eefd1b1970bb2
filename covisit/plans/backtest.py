"""Trying basket and support limits on past views and testing the lists on later visits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.config import MAX_ITEMS, MIN_ITEMS, TOP_K
from covisit.operators.baskets import eligible_baskets
from covisit.operators.columns import BASKET_SIZE, ITEM, ITEM_A, ITEM_B, ITEMS, NEIGHBOR, SCORE, USER
from covisit.operators.neighbors import mirror, rank_neighbors, top_k
from covisit.operators.pairs import basket_pairs
from covisit.operators.served import ARRAYS_PER_TASK, ROWS_PER_TASK, spread_join
from covisit.sources.staging import staged

LIMIT, SUPPORT = "max_items", "min_support"
#: Pairs that a task counts.  Each different one takes about 200 bytes of memory there: two ids and a count per basket limit.
PAIRS_PER_TASK = 500_000


def lists_by_setting(
    past: DataFrame, max_items: Sequence[int], min_supports: Sequence[int], k: int = TOP_K, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """``(max_items, item_id, partners_<s>...)``: each item's list under every basket limit and support ``s``.

    Pairs are built and shuffled once for all settings: each pair is counted per basket limit, and as
    lists are ordered by score, those of a higher support are the beginnings of those of a lower one.
    Baskets are written out first to find the number of their pairs, and so of the tasks that count and
    rank them: Spark would judge by the size of the baskets, which is far smaller.
    """
    baskets = staged(eligible_baskets(past, MIN_ITEMS, max(max_items)).select(ITEMS, F.size(ITEMS).alias(BASKET_SIZE)), "past")
    number = baskets.agg(F.sum(F.col(BASKET_SIZE) * (F.col(BASKET_SIZE) - 1) / 2)).first()[0] or 0
    tasks = max(1, math.ceil(number / pairs_per_task))
    pairs = basket_pairs(baskets, [BASKET_SIZE], keep_user=False, tasks=tasks)
    counts = pairs.groupBy(ITEM_A, ITEM_B).agg(*(F.count_if(F.col(BASKET_SIZE) <= n).alias(f"_{n}") for n in max_items))
    per_limit = F.inline(F.array(*(F.struct(F.lit(n).alias(LIMIT), F.col(f"_{n}").alias(SCORE)) for n in max_items)))
    counts = counts.where(F.col(f"_{max(max_items)}") >= min(min_supports)).select(ITEM_A, ITEM_B, per_limit)
    edges = mirror(counts.where(F.col(SCORE) >= min(min_supports)), [LIMIT]).repartition(tasks, LIMIT, ITEM)
    partners = (F.collect_list(F.when(F.col(SCORE) >= s, F.col(NEIGHBOR))).alias(f"partners_{s}") for s in min_supports)
    return top_k(rank_neighbors(edges, [LIMIT]), k).groupBy(LIMIT, ITEM).agg(*partners)


def _per_setting(rows: DataFrame, min_supports: Sequence[int], **measures) -> DataFrame:
    """``(max_items, min_support, <measure>...)``; a measure makes an aggregate from a column of partners."""

    def of(s: int) -> Column:
        return F.struct(F.lit(s).alias(SUPPORT), *(m(F.col(f"partners_{s}")).alias(name) for name, m in measures.items()))

    return rows.groupBy(LIMIT).agg(F.array(*map(of, min_supports)).alias("_all")).select(LIMIT, F.inline("_all"))


def threshold_backtest(
    past: DataFrame,
    visits: DataFrame,
    day: str,
    max_items: Sequence[int],
    min_supports: Sequence[int],
    k: int = TOP_K,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``(max_items, min_support, lists, entries, visits, listed_visits, hits)``, one row per setting.

    Lists come from ``past`` (user and item).  ``visits`` has the column ``day`` as well; a test basket is
    what a user viewed on one day, 2 to 99 items.  A visit is a basket and one of its items: it is listed
    if the item has a list, and a hit if the basket holds a partner from it.
    """
    lists = staged(lists_by_setting(past, max_items, min_supports, k), "lists")
    baskets = staged(eligible_baskets(visits, MIN_ITEMS, MAX_ITEMS, [day]), "baskets")
    arrays = (baskets.agg(F.sum(F.size(ITEMS))).first()[0] or 0) + lists.count() * len(min_supports)
    met = baskets.select(USER, ITEMS, F.explode(ITEMS).alias(ITEM))
    listed = spread_join(met, lists, [ITEM], USER, rows_per_task, math.ceil(arrays / ARRAYS_PER_TASK) or None)
    sizes = _per_setting(lists, min_supports, lists=lambda p: F.count_if(F.size(p) > 0), entries=lambda p: F.sum(F.size(p)))
    tested = _per_setting(
        listed, min_supports, listed_visits=lambda p: F.count_if(F.size(p) > 0), hits=lambda p: F.count_if(F.arrays_overlap(p, F.col(ITEMS)))
    )
    settings = baskets.agg(F.sum(F.size(ITEMS)).alias("visits")).select("visits", F.explode(F.array(*map(F.lit, max_items))).alias(LIMIT))
    settings = settings.select("*", F.explode(F.array(*map(F.lit, min_supports))).alias(SUPPORT))
    found = settings.join(sizes, [LIMIT, SUPPORT], "left").join(tested, [LIMIT, SUPPORT], "left").na.fill(0)
    return found.select(LIMIT, SUPPORT, "lists", "entries", "visits", "listed_visits", "hits")
