"""Pair counting on 64-bit item hashes, for the thresholded path.

The pair shuffle is the largest of the job.  Counting pairs of 64-bit hashes
instead of pairs of strings roughly halves its row size and speeds up hashing
and sorting.  Only pairs that reach the support threshold (usually a small
fraction) are decoded back to ids, through a dictionary built from the same
eligible rows.

Pairs are sent as lists of partners, and a partner in such a list as the upper half of its hash: 4 bytes
a pair.  The few items that share their upper half with another item are sent with the whole hash instead,
so no pair is ever counted for another one.

Collisions: two different ids with one hash would merge their counts.  The
dictionary has one row per hash with its smallest and largest id; where they
differ the hash is shared, and a supported pair that holds it fails the job
(``raise_error``), so a collision can never produce a wrong row silently.  With
64-bit hashes this needs on the order of billions of distinct ids to become likely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.operators.columns import ITEM, ITEM_A, ITEM_B, ITEMS, SCORE, USER
from covisit.operators.pairs import pair_tasks

HASH = "item_hash"
HALF = "hash_half"


def with_item_hash(ui: DataFrame, item_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    return ui.withColumn(HASH, item_hash(F.col(ITEM)).cast("long"))


def hash_dictionary(distinct_ui: DataFrame, item_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``(item_hash, item_id, shared, uses)``: the id behind each hash, whether it is one of several, and its rows.

    ``distinct_ui`` are the de-duplicated interactions.  Counting them keeps the optimizer from
    looking through that de-duplication, so its shuffle is reused and the source is read once.
    They are counted by id first: a task has most items only a few times, so nearly every row is
    sent, and an id with its count is the least to send.  Hashes then meet with one row per item.
    """
    items = distinct_ui.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_rows"))
    ids = with_item_hash(items, item_hash).groupBy(HASH)
    ids = ids.agg(F.min(ITEM).alias(ITEM), F.max(ITEM).alias("_last"), F.sum("_rows").alias("_uses")).where("_uses > 0")
    return ids.select(HASH, ITEM, (F.col(ITEM) != F.col("_last")).alias("shared"), F.col("_uses").alias("uses"))


def with_hash_half(hashes: DataFrame) -> DataFrame:
    """Adds the upper half of ``item_hash``, an int."""
    return hashes.withColumn(HALF, F.shiftright(HASH, 32).cast("int"))


def shared_halves(ids: DataFrame) -> DataFrame:
    """``(hash_half, _whole=true)``: upper halves that different hashes of ``ids`` have in common.

    Of a million items about 100 halves are shared, of ten million about 10,000: few enough to broadcast.
    """
    # Asking for every column keeps the dictionary as it is elsewhere in the job, so that it is built once.
    halves = with_hash_half(ids.where(F.col("shared").isNotNull())).groupBy(HALF).agg(F.min(HASH).alias("_low"), F.max(HASH).alias("_high"))
    return F.broadcast(halves.where("_low < _high").select(HALF, F.lit(True).alias("_whole")))


def short_dictionary(ids: DataFrame, shared: DataFrame) -> DataFrame:
    """The dictionary ``ids`` by the numbers that ``short_partner_lists`` sends: halves, or whole hashes.

    A whole hash that is small enough to be taken for a half counts as shared.
    """
    whole = F.col("_whole").isNotNull()
    mistakable = whole & F.col(HASH).between(-(1 << 31), (1 << 31) - 1)
    number = F.when(whole, F.col(HASH)).otherwise(F.col(HALF).cast("long"))
    return with_hash_half(ids).join(shared, HALF, "left").select(number.alias(HASH), ITEM, (F.col("shared") | mistakable).alias("shared"), "uses")


def short_partner_lists(hashed_ui: DataFrame, shared: DataFrame, tasks: int, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, _ha, halves, hashes)``: every item of every basket with the items after it.

    As in ``pairs.partner_lists``, all lists of an item are in one of ``tasks`` partitions.  Items with
    an upper half of their own come first in a basket and are sent as that half.  ``hashes`` is null
    if there are none, as in nearly every row: an empty list would take room in each.
    """
    whole = F.col("_whole").isNotNull()
    items = with_hash_half(hashed_ui).join(shared, HALF, "left").groupBy(*by, USER)
    baskets = items.agg(
        F.sort_array(F.collect_list(F.when(~whole, F.col(HALF)))).alias("halves"),
        F.sort_array(F.collect_list(F.when(whole, F.col(HASH)))).alias("hashes"),
    )
    dealt = baskets.select(*by, "halves", "hashes").repartition(math.ceil(tasks / 2))
    numbers = F.concat(F.col("halves").cast("array<bigint>"), "hashes")
    owned = dealt.select(*by, "halves", "hashes", F.posexplode(numbers).alias("_pos", "_ha"))
    after = F.size("halves") - F.col("_pos") - 1  # halves after this item; below 0 from the first whole hash on
    hashes = F.slice("hashes", F.greatest(1 - after, F.lit(1)), F.size("hashes"))
    lists = owned.where(after + F.size("hashes") > 0).select(
        *by,
        "_ha",
        F.slice("halves", F.col("_pos") + 2, F.greatest(after, F.lit(0))).alias("halves"),
        F.when(F.size("hashes") > 0, hashes).alias("hashes"),
    )
    return lists.repartition(tasks, *by, "_ha")


def hashed_pair_totals(
    eligible_ui: DataFrame,
    distinct_ui: DataFrame,
    min_support: int,
    by: Sequence[str] = (),
    item_hash: Callable[[Column], Column] = F.xxhash64,
    tasks: int | None = None,
    uses: str | None = None,
) -> DataFrame:
    """``(*by, item_a, item_b, score)`` for pairs with ``score >= min_support``, ``item_a < item_b``.

    ``distinct_ui`` holds the distinct ``(*by, user_id, item_id)`` rows and ``eligible_ui`` those
    of eligible users; ``item_hash`` maps an id column to a 64-bit integer.  ``tasks`` come from
    ``pair_tasks``; without them ``eligible_ui`` is read once more to find their number.
    ``uses`` names a further column: the rows of ``distinct_ui`` with either item.
    """
    tasks = tasks or pair_tasks(eligible_ui, by=by)
    ids = hash_dictionary(distinct_ui, item_hash)
    shared = shared_halves(ids)
    lists = short_partner_lists(with_item_hash(eligible_ui, item_hash), shared, tasks, by)
    partners = F.concat(F.col("halves").cast("array<bigint>"), F.coalesce("hashes", F.array().cast("array<bigint>")))
    totals = lists.select(*by, "_ha", F.explode(partners).alias("_hb")).groupBy(*by, "_ha", "_hb").agg(F.count(F.lit(1)).alias(SCORE))
    return with_item_ids(totals.where(F.col(SCORE) >= min_support), short_dictionary(ids, shared), SCORE, by, tasks, uses)


def hashed_baskets(eligible_ui: DataFrame, by: Sequence[str] = (), item_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``(*by, user_id, items)``: every user's sorted item hashes."""
    return with_item_hash(eligible_ui, item_hash).groupBy(*by, USER).agg(F.sort_array(F.collect_list(HASH)).alias(ITEMS))


def hashed_pairs(eligible_ui: DataFrame, by: Sequence[str] = (), item_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``(*by, _ha, _hb)``: every pair of a user's items once, as item hashes with the smaller first."""
    baskets = hashed_baskets(eligible_ui, by, item_hash)
    return baskets.select(*by, ITEMS, F.posexplode(ITEMS).alias("_pos", "_ha")).select(
        *by, "_ha", F.explode(F.slice(ITEMS, F.col("_pos") + 2, F.size(ITEMS) - F.col("_pos") - 1)).alias("_hb")
    )


def with_item_ids(
    pairs: DataFrame,
    ids: DataFrame,
    value: str,
    by: Sequence[str] = (),
    tasks: int = 1,
    uses: str | None = None,
) -> DataFrame:
    """``(*by, item_a, item_b, value)`` of pairs given as hashes ``_ha`` and ``_hb``; a shared hash fails the job.

    ``ids`` is the dictionary of those hashes (see ``hash_dictionary``).  ``uses`` names a further
    column for the uses of both items together.

    With more than one of ``tasks``, pairs are dealt out for their second id by number, so that
    partitions are not merged: Spark would judge them by the size of the hashes, and the pairs take
    far more memory once they have their ids and are ranked.
    """
    for side in "ab":
        if side == "b" and tasks > 1:
            pairs = pairs.repartition(tasks, "_hb")
        renamed = ids.select(F.col(HASH).alias(f"_h{side}"), F.col(ITEM).alias(f"_i{side}"), F.col("shared").alias(f"_s{side}"), F.col("uses").alias(f"_u{side}"))
        pairs = pairs.join(renamed, f"_h{side}")
    a, b = F.col("_ia"), F.col("_ib")
    collision = F.raise_error(F.concat(F.lit("item hash collision involving "), a, F.lit(" / "), b))
    return pairs.select(
        *by,
        F.least(a, b).alias(ITEM_A),
        F.greatest(a, b).alias(ITEM_B),
        F.when(F.col("_sa") | F.col("_sb"), collision).otherwise(F.col(value)).alias(value),
        *([(F.col("_ua") + F.col("_ub")).alias(uses)] if uses else []),
    )
