"""Item pairs within a basket and their totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.operators.baskets import basket_sizes
from covisit.operators.columns import BASKET_SIZE, ITEM_A, ITEM_B, ITEMS, SCORE, USER, WEIGHT

#: Pairs that a task counts.  Each different one takes about 100 bytes of memory there.
PAIRS_PER_TASK = 2_000_000


def basket_pairs(baskets: DataFrame, by: Sequence[str] = (), keep_user: bool = True, tasks: int | None = None) -> DataFrame:
    """Every unordered pair of a basket's items once, as ``item_a < item_b``.

    ``items`` must be sorted and distinct (see ``collect_baskets``); each item
    is paired with the items after it, so a basket of n items gives n(n-1)/2
    rows and no self-pairs.  Runs as two code-generated generators, with no
    join and no shuffle.

    With ``tasks``, items are sent with their partners first (see ``partner_lists``), so that
    all pairs of an ``item_a`` are in one of that many partitions and can be counted there.
    """
    owner = [USER] if keep_user else []
    if tasks:
        lists = partner_lists(baskets, tasks, keep=[*by, *owner])
        return lists.select(*by, *owner, ITEM_A, F.explode("others").alias(ITEM_B))
    return baskets.select(*by, *owner, ITEMS, F.posexplode(ITEMS).alias("_pos", ITEM_A)).select(
        *by,
        *owner,
        ITEM_A,
        F.explode(F.slice(ITEMS, F.col("_pos") + 2, F.size(ITEMS) - F.col("_pos") - 1)).alias(ITEM_B),
    )


def pair_events(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, item_a, item_b, weight=1)``: one event per pair per basket."""
    return basket_pairs(baskets, by, keep_user=False).withColumn(WEIGHT, F.lit(1).cast("bigint"))


def count_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of rows per ``(*by, item_a, item_b)`` as ``score``."""
    return pairs.groupBy(*by, ITEM_A, ITEM_B).agg(F.count(F.lit(1)).alias(SCORE))


def pair_tasks(rows: DataFrame, max_items: int | None = None, by: Sequence[str] = (), pairs_per_task: int = PAIRS_PER_TASK) -> int:
    """Tasks that counting the pairs of all users takes; reads ``rows``, one or more per user and item.

    Repeats count as items here, but no user as more than ``max_items``.
    """
    size = F.col(BASKET_SIZE) if max_items is None else F.least(BASKET_SIZE, F.lit(max_items))
    pairs = basket_sizes(rows, by).agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    return max(1, math.ceil(pairs / pairs_per_task))


def partner_lists(baskets: DataFrame, tasks: int, by: Sequence[str] = (), item: str = ITEM_A, keep: Sequence[str] = ()) -> DataFrame:
    """``(*by, *keep, <item>, others)``: every item of every basket with the items after it.

    All lists of an item are in one of ``tasks`` partitions, so its pairs need only be built and
    counted there.  Baskets are dealt out first: their lists are much larger than they are.
    """
    dealt = baskets.select(*by, *keep, ITEMS).repartition(math.ceil(tasks / 2))
    owned = dealt.select(*by, *keep, ITEMS, F.posexplode(ITEMS).alias("_pos", item)).where(F.col("_pos") < F.size(ITEMS) - 1)
    others = F.slice(ITEMS, F.col("_pos") + 2, F.size(ITEMS) - F.col("_pos") - 1)
    return owned.select(*by, *keep, item, others.alias("others")).repartition(tasks, *by, item)


def count_basket_pairs(baskets: DataFrame, tasks: int, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, item_a, item_b, score)``: baskets holding both items, counted in at least ``tasks`` tasks."""
    tasks = max(tasks, int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lists = partner_lists(baskets, tasks, by)
    return count_pairs(lists.select(*by, ITEM_A, F.explode("others").alias(ITEM_B)), by)


def sum_pairs(pairs: DataFrame, value: str = WEIGHT, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``value`` per written ``(*by, item_a, item_b)``; ``(b, a)`` stays apart.

    Summing (rather than counting) lets partial totals merge.
    """
    return pairs.groupBy(*by, ITEM_A, ITEM_B).agg(F.sum(value).cast("bigint").alias(SCORE))


def supported(counts: DataFrame, min_support: int) -> DataFrame:
    """Pairs whose total reaches ``min_support``."""
    return counts.where(F.col(SCORE) >= min_support)
