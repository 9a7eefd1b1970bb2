"""What users open directly after an item: moves between items in the order of viewing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.config import MAX_ITEMS, MIN_ITEMS, MIN_SUPPORT, TOP_K
from covisit.operators.baskets import distinct_interactions, eligible_interactions
from covisit.operators.columns import ITEM, NEIGHBOR, SCORE, USER
from covisit.operators.neighbors import rank_neighbors, top_k
from covisit.operators.pairs import supported

#: A user's views are put in order in blocks of this length, so that a long history fills no task.
BLOCK_MINUTES = 360


def moves(views: DataFrame, within_minutes: int = 30, block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """Distinct ``(user_id, item_id, neighbor_id)``: a view directly followed by one of another item.

    ``views`` has ``user_id``, ``item_id``, ``view_id`` and ``view_ts``; order is by time, then id.
    Copies of a view stand next to each other in that order, where they make no move and hide none, so
    they need no removal.  Each block also holds the views of the first ``within_minutes`` after it:
    whatever may follow its last view.
    """
    block = F.window("view_ts", f"{block_minutes + within_minutes} minutes", f"{block_minutes} minutes")["start"]
    order = Window.partitionBy(USER, "_block").orderBy("view_ts", "view_id")
    follower = F.lead(F.struct(ITEM, "view_ts")).over(order)
    ordered = views.select(USER, ITEM, "view_id", "view_ts", block.alias("_block")).withColumn("_next", follower)
    in_block = F.col("view_ts") < F.col("_block") + F.make_dt_interval(mins=F.lit(block_minutes))
    in_time = F.col("_next.view_ts") <= F.col("view_ts") + F.make_dt_interval(mins=F.lit(within_minutes))
    found = ordered.where(in_block & in_time & (F.col("_next.item_id") != F.col(ITEM)))
    return found.select(USER, ITEM, F.col("_next.item_id").alias(NEIGHBOR)).distinct()


def next_items(
    views: DataFrame,
    min_items: int = MIN_ITEMS,
    max_items: int = MAX_ITEMS,
    min_support: int = MIN_SUPPORT,
    k: int = TOP_K,
    within_minutes: int = 30,
) -> DataFrame:
    """``(item_id, neighbor_id, score, rank)``: the items most users open directly after each item.

    The score counts users within the basket limits that made the move at least once.  Their views are
    picked by user and item together, which spreads a crawler's rows over all tasks and drops them there.
    """
    views = views.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    kept = eligible_interactions(distinct_interactions(views), min_items, max_items)
    made = moves(views.join(kept, [USER, ITEM], "left_semi"), within_minutes)
    counts = made.groupBy(ITEM, NEIGHBOR).agg(F.count(F.lit(1)).alias(SCORE))
    return top_k(rank_neighbors(supported(counts, min_support)), k)
