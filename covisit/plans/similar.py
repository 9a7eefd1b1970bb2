"""Related items by share of common users, so that items everyone views don't lead every list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.config import MAX_ITEMS, MIN_ITEMS, MIN_SUPPORT, TOP_K
from covisit.operators.baskets import distinct_interactions, eligible_interactions
from covisit.operators.columns import ITEM, NEIGHBOR, RANK, SCORE
from covisit.operators.encoded import hashed_pair_totals
from covisit.operators.neighbors import mirror, top_k
from covisit.sources.staging import staged

SIMILARITY = "similarity"


def similar_items(
    interactions: DataFrame, min_items: int = MIN_ITEMS, max_items: int = MAX_ITEMS, min_support: int = MIN_SUPPORT, k: int = TOP_K
) -> DataFrame:
    """``(item_id, neighbor_id, score, similarity, rank)`` for ranks 1..k.

    Similarity is the users holding both items divided by those holding at least one of them; ties go
    to the smaller id.  Only users within the basket limits count.
    """
    kept = staged(eligible_interactions(distinct_interactions(interactions), min_items, max_items), "kept")
    pairs = hashed_pair_totals(kept, kept, min_support, uses="_users")
    either = F.col("_users") - F.col(SCORE)  # users of both items were counted for each of them
    edges = mirror(pairs.withColumn(SIMILARITY, F.col(SCORE) / either), [SIMILARITY])
    best = Window.partitionBy(ITEM).orderBy(F.desc(SIMILARITY), NEIGHBOR)
    return top_k(edges.select(ITEM, NEIGHBOR, SCORE, SIMILARITY, F.row_number().over(best).alias(RANK)), k)
