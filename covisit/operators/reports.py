"""Operational reports around the daily refresh.

All of them aggregate per day (or per day and user/item) with partial
aggregation before each shuffle; the per-day summary tables they join are one
row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.config import Thresholds
from covisit.functions.text import log_field_count, log_fields
from covisit.operators.baskets import basket_sizes, collect_baskets, distinct_interactions, eligible_interactions
from covisit.operators.columns import BASKET_SIZE, ITEM, SCORE, USER
from covisit.operators.neighbors import mirror
from covisit.operators.pairs import count_basket_pairs, pair_tasks


def split_log_lines(lines: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted lines as interactions partitioned by day, rejected lines to quarantine.

    Quarantined rows keep the line exactly as stored with its day and field
    count, so bad input stays visible and countable.
    """
    tagged = lines.select("log_day", "line", log_field_count("line").alias("fields"))
    fields = log_fields("line")
    (
        tagged.where(F.col("fields") == 3)
        .select("log_day", fields[0].alias(USER), fields[1].alias(ITEM))
        .write.mode("overwrite")
        .partitionBy("log_day")
        .parquet(accepted_path)
    )
    tagged.where(F.col("fields") != 3).write.mode("overwrite").parquet(quarantine_path)


def basket_size_distribution(interactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, basket_size, cookies)``: users per distinct-item basket size."""
    sizes = basket_sizes(distinct_interactions(interactions, by), by)
    return sizes.groupBy(*by, BASKET_SIZE).agg(F.count(F.lit(1)).alias("cookies"))


def oversized_users(interactions: DataFrame, max_items: int, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, user_id, distinct_items, valid_lines)`` of users over ``max_items``."""
    sizes = basket_sizes(distinct_interactions(interactions, by), by).where(F.col(BASKET_SIZE) > max_items)
    lines = interactions.groupBy(*by, USER).agg(F.count(F.lit(1)).alias("valid_lines"))
    return sizes.join(lines, [*by, USER]).select(
        *by, USER, F.col(BASKET_SIZE).alias("distinct_items"), "valid_lines"
    )


def item_support(interactions: DataFrame, t: Thresholds = Thresholds(), by: Sequence[str] = ()) -> DataFrame:
    """``(*by, item_id, eligible_users)``: eligible users that hold each item.

    An item below the support threshold cannot appear in any list, so these
    counts bound what the pair stage can produce.
    """
    ui = eligible_interactions(distinct_interactions(interactions, by), t.min_items, t.max_items, by)
    return ui.groupBy(*by, ITEM).agg(F.count(F.lit(1)).alias("eligible_users"))


def record_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(key, change)`` for keys added, removed or changed between two record sets."""
    o = old.select("key", F.col("value").alias("_old"))
    n = new.select("key", F.col("value").alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("_old") != F.col("_new"), F.lit("changed"))
    )
    return o.join(n, "key", "full_outer").select("key", change.alias("change")).where(F.col("change").isNotNull())


def run_stats(lines: DataFrame, t: Thresholds = Thresholds(), day: str = "log_day") -> DataFrame:
    """Per-day counts of every refresh stage, from raw log lines.

    lines, valid_lines, users, under_min, over_max, pair_events,
    distinct_pairs, supported_pairs, lists, lists_cut, list_entries.
    """
    by = [day]
    line_stats = lines.groupBy(day).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((log_field_count("line") == 3).cast("long")).alias("valid_lines"),
    )
    fields = log_fields("line")
    valid = lines.where(log_field_count("line") == 3).select(day, fields[0].alias(USER), fields[1].alias(ITEM))
    ui = distinct_interactions(valid, by)
    sizes = basket_sizes(ui, by)
    n = F.col(BASKET_SIZE)
    kept = n.between(t.min_items, t.max_items)
    user_stats = sizes.groupBy(day).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum((n < t.min_items).cast("long")).alias("under_min"),
        F.sum((n > t.max_items).cast("long")).alias("over_max"),
        F.sum(F.when(kept, (n * (n - 1) / 2).cast("long")).otherwise(F.lit(0).cast("long"))).alias("pair_events"),
    )
    baskets = collect_baskets(eligible_interactions(ui, t.min_items, t.max_items, by), by)
    totals = count_basket_pairs(baskets, pair_tasks(valid, t.max_items, by), by)
    pair_stats = totals.groupBy(day).agg(
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.sum((F.col(SCORE) >= t.min_support).cast("long")).alias("supported_pairs"),
    )
    partners = (
        mirror(totals.where(F.col(SCORE) >= t.min_support), by)
        .groupBy(day, ITEM)
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    list_stats = partners.groupBy(day).agg(
        F.count(F.lit(1)).alias("lists"),
        F.sum((F.col("_p") > t.k).cast("long")).alias("lists_cut"),
        F.sum(F.least(F.col("_p"), F.lit(t.k))).cast("long").alias("list_entries"),
    )
    out = line_stats
    for part in (user_stats, pair_stats, list_stats):
        out = out.join(part, day, "left")
    counts = ["lines", "valid_lines", "users", "under_min", "over_max", "pair_events", "distinct_pairs", "supported_pairs", "lists", "lists_cut", "list_entries"]
    return out.select(F.col(day).alias("log_day"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def list_churn(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Per item listed on both days: partners kept, added and removed, and their Jaccard overlap.

    ``*_edges`` hold ``(item_id, neighbor_id)``; a partner listed twice counts once.
    """
    o = old_edges.select(ITEM, "neighbor_id").distinct().withColumn("_o", F.lit(True))
    n = new_edges.select(ITEM, "neighbor_id").distinct().withColumn("_n", F.lit(True))
    both_days = o.select(ITEM).distinct().join(n.select(ITEM).distinct(), ITEM)
    joined = o.join(n, [ITEM, "neighbor_id"], "full_outer").join(both_days, ITEM, "left_semi")
    kept = F.sum((F.col("_o").isNotNull() & F.col("_n").isNotNull()).cast("long"))
    added = F.sum(F.col("_o").isNull().cast("long"))
    removed = F.sum(F.col("_n").isNull().cast("long"))
    return joined.groupBy(ITEM).agg(kept.alias("kept"), added.alias("added"), removed.alias("removed")).select(
        ITEM, "kept", "added", "removed", (F.col("kept") / (F.col("kept") + F.col("added") + F.col("removed"))).alias("jaccard")
    )


def oversized_share(interactions: DataFrame, max_items: int, by: Sequence[str]) -> DataFrame:
    """``(*by, valid_lines, oversized_lines, oversized_users, oversized_share)``.

    How much of each slice's traffic comes from users the basket limit
    removes (crawlers): their lines and their share of all valid lines.
    """
    sizes = basket_sizes(distinct_interactions(interactions, by), by)
    per_user = interactions.groupBy(*by, USER).agg(F.count(F.lit(1)).alias("_lines"))
    tagged = per_user.join(sizes, [*by, USER], "left").withColumn("_over", F.col(BASKET_SIZE) > max_items)
    return tagged.groupBy(*by).agg(
        F.sum("_lines").cast("long").alias("valid_lines"),
        F.sum(F.when(F.col("_over"), F.col("_lines")).otherwise(0)).cast("long").alias("oversized_lines"),
        F.sum(F.col("_over").cast("long")).cast("long").alias("oversized_users"),
    ).withColumn("oversized_share", F.col("oversized_lines") / F.col("valid_lines"))
