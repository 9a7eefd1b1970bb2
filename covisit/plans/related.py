"""Related items: the core co-occurrence computation as one plan.

    interactions -> distinct (user, item) -> basket-size filter -> sorted baskets
    -> unordered pairs -> pair totals -> support cut -> mirror -> rank -> top k

Pairs are counted on 64-bit item hashes when only supported pairs are needed
(``supported_totals``); the unthresholded totals keep string keys.

Shuffles of the large data: distinct keyed on (user, item); the basket-size
window keyed on user (baskets reuse that partitioning, so no join is needed);
pair totals, sent as lists of partners keyed on a, 4 bytes a pair; and the ranking
keyed on item, where a window group limit keeps at most k rows per item on
each side of the exchange.  Lists and serving records reuse the ranking's
partitioning.  The hash dictionary is built from the already shuffled
distinct rows, and only supported pairs are joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from covisit.config import KEY_PREFIX, MAX_ITEMS, MIN_ITEMS, MIN_SUPPORT, TOP_K
from covisit.operators.baskets import collect_baskets, distinct_interactions, eligible_interactions
from covisit.operators.encoded import hashed_pair_totals
from covisit.operators.neighbors import mirror, neighbor_lists, rank_neighbors, serving_records, top_k
from covisit.operators.pairs import count_basket_pairs, pair_tasks, supported
from covisit.operators.columns import ITEM, NEIGHBOR, RANK, SCORE


def eligible(interactions: DataFrame, min_items: int = MIN_ITEMS, max_items: int = MAX_ITEMS, by: Sequence[str] = ()) -> DataFrame:
    """Sorted baskets of users with ``min_items`` to ``max_items`` distinct items."""
    return collect_baskets(eligible_interactions(distinct_interactions(interactions, by), min_items, max_items, by), by)


def pair_totals(
    interactions: DataFrame,
    min_items: int = MIN_ITEMS,
    max_items: int = MAX_ITEMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """``(*by, item_a, item_b, score)``: eligible users holding both items, no threshold."""
    return count_basket_pairs(eligible(interactions, min_items, max_items, by), pair_tasks(interactions, max_items, by), by)


def ranked_edges(
    interactions: DataFrame,
    min_items: int = MIN_ITEMS,
    max_items: int = MAX_ITEMS,
    min_support: int = MIN_SUPPORT,
    by: Sequence[str] = (),
    hash_ids: bool = True,
) -> DataFrame:
    """Every supported edge in both directions with its rank, uncut."""
    counts = supported_totals(interactions, min_items, max_items, min_support, by, hash_ids)
    return rank_neighbors(mirror(counts, by), by)


def supported_totals(
    interactions: DataFrame,
    min_items: int = MIN_ITEMS,
    max_items: int = MAX_ITEMS,
    min_support: int = MIN_SUPPORT,
    by: Sequence[str] = (),
    hash_ids: bool = True,
) -> DataFrame:
    """Pair totals that reach ``min_support`` (``item_a < item_b``).

    With ``hash_ids`` pairs are counted on 64-bit item hashes and only the
    supported ones are decoded (see ``operators.encoded``).  The size of that
    count is measured first, which reads ``interactions`` once more.
    """
    if hash_ids:
        distinct_ui = distinct_interactions(interactions, by)
        ui = eligible_interactions(distinct_ui, min_items, max_items, by)
        return hashed_pair_totals(ui, distinct_ui, min_support, by, tasks=pair_tasks(interactions, max_items, by))
    return supported(pair_totals(interactions, min_items, max_items, by), min_support)


def top_neighbors_from_totals(
    totals: DataFrame,
    min_support: int = MIN_SUPPORT,
    k: int = TOP_K,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pair totals -> each item's top ``k`` partners (support cut, mirror, rank, cut)."""
    edges = mirror(supported(totals, min_support), by)
    return top_k(rank_neighbors(edges, by), k).select(*by, ITEM, NEIGHBOR, SCORE, RANK)


def related_items(
    interactions: DataFrame,
    min_items: int = MIN_ITEMS,
    max_items: int = MAX_ITEMS,
    min_support: int = MIN_SUPPORT,
    k: int = TOP_K,
    by: Sequence[str] = (),
    hash_ids: bool = True,
) -> DataFrame:
    """``(*by, item_id, neighbor_id, score, rank)`` for ranks 1..k.

    ``interactions`` has ``user_id`` and ``item_id`` (see
    ``operators.interactions.interactions``); ``by`` names columns that split
    the input into independent computations, such as a day.  ``hash_ids``
    counts pairs on 64-bit item hashes (see ``supported_totals``).
    """
    counts = supported_totals(interactions, min_items, max_items, min_support, by, hash_ids)
    return top_neighbors_from_totals(counts, min_support, k, by)


def related_records(
    interactions: DataFrame,
    min_items: int = MIN_ITEMS,
    max_items: int = MAX_ITEMS,
    min_support: int = MIN_SUPPORT,
    k: int = TOP_K,
    prefix: str = KEY_PREFIX,
    by: Sequence[str] = (),
    hash_ids: bool = True,
) -> DataFrame:
    """``(*by, key, value)`` serving records of the related items."""
    ranked = related_items(interactions, min_items, max_items, min_support, k, by, hash_ids)
    return serving_records(neighbor_lists(ranked, by), prefix, by)


def records_from_totals(
    totals: DataFrame,
    min_support: int = MIN_SUPPORT,
    k: int = TOP_K,
    prefix: str = KEY_PREFIX,
    by: Sequence[str] = (),
) -> DataFrame:
    """Serving records straight from pair totals (the last stage of a staged run)."""
    ranked = top_neighbors_from_totals(totals, min_support, k, by)
    return serving_records(neighbor_lists(ranked, by), prefix, by)
