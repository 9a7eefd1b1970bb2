"""Mirrored edges, ranking, top-k and per-item lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.config import KEY_PREFIX
from covisit.functions.text import serving_key, serving_value
from covisit.operators.columns import ITEM, ITEM_A, ITEM_B, NEIGHBOR, RANK, SCORE


def mirror(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each pair (a, b, n) becomes edges (a -> b, n) and (b -> a, n), in one pass."""
    a, b, n = F.col(ITEM_A), F.col(ITEM_B), F.col(SCORE)
    return counts.select(
        *by,
        F.inline(
            F.array(
                F.struct(a.alias(ITEM), b.alias(NEIGHBOR), n.alias(SCORE)),
                F.struct(b.alias(ITEM), a.alias(NEIGHBOR), n.alias(SCORE)),
            )
        ),
    )


def rank_window(by: Sequence[str] = ()) -> Window:
    """Order of an item's partners: score descending, then partner id ascending."""
    return Window.partitionBy(*by, ITEM).orderBy(F.col(SCORE).desc(), F.col(NEIGHBOR).asc())


def rank_neighbors(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number each item's edges 1..n by the fixed order; ties never share a rank."""
    return edges.withColumn(RANK, F.row_number().over(rank_window(by)))


def top_k(ranked: DataFrame, k: int) -> DataFrame:
    """Keep ranks 1..k (planned as a window group limit on both sides of the shuffle)."""
    return ranked.where(F.col(RANK) <= k)


def neighbor_lists(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, item_id, neighbors)``: ranked partners as (rank, neighbor_id, score) in rank order.

    Groups by the window's own partitioning, so no extra shuffle is planned.
    """
    return ranked.groupBy(*by, ITEM).agg(
        F.sort_array(F.collect_list(F.struct(RANK, NEIGHBOR, SCORE))).alias("neighbors")
    )


def serving_records(lists: DataFrame, prefix: str = KEY_PREFIX, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, key, value)``: prefixed key and packed ``id:score,...`` value per item.

    Fails the job on ids containing ':', ',', a tab or a line break.  Every
    partner of an item is itself keyed (pairs are mirrored), so checking keys
    covers every id in the values.
    """
    return lists.select(*by, serving_key(ITEM, prefix).alias("key"), serving_value("neighbors").alias("value"))
