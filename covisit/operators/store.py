"""Key-value store snapshots: liveness, merging a publish, keys left to expire.

A snapshot is ``(store_key, store_value, set_at, ttl_seconds)``; a key is live
at time T when it has no expiry or ``set_at + ttl_seconds`` is later than T.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.config import KEY_PREFIX, TTL_SECONDS
from covisit.functions.time import parse_timestamp, ts_literal


def expires_at(set_at: str = "set_at", ttl: str = "ttl_seconds") -> Column:
    """When a key expires; null for keys that never expire."""
    return F.timestamp_add("SECOND", F.col(ttl), F.col(set_at))


def live_at(snapshot: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Keys still live at ``at``."""
    t = ts_literal(parse_timestamp(at))
    return snapshot.where(F.col("ttl_seconds").isNull() | (expires_at() > t))


def merge_publish(
    snapshot: DataFrame,
    records: DataFrame,
    at: str | dt.datetime,
    ttl_seconds: int = TTL_SECONDS,
) -> DataFrame:
    """Store state right after setting every ``(key, value)`` record at time ``at``.

    Records replace any old entry of their key, live or expired; other live
    keys keep their rows; expired keys that were not rewritten are gone.
    Merging the same records again gives the same state.
    """
    t = parse_timestamp(at)
    written = records.select(
        F.col("key").alias("store_key"),
        F.col("value").alias("store_value"),
        ts_literal(t).alias("set_at"),
        F.lit(ttl_seconds).cast("int").alias("ttl_seconds"),
    )
    kept = live_at(snapshot, t).join(written.select("store_key"), "store_key", "left_anti")
    return kept.select("store_key", "store_value", "set_at", "ttl_seconds").unionByName(written)


def keys_left_to_expire(
    snapshot: DataFrame,
    latest_keys: DataFrame,
    at: str | dt.datetime,
    prefix: str = KEY_PREFIX,
) -> DataFrame:
    """``(store_key, expires_at)``: live keys of ``prefix`` that the latest publish does not rewrite."""
    ours = live_at(snapshot.where(F.col("store_key").startswith(prefix)), at)
    return ours.join(latest_keys.select(F.col("key").alias("store_key")), "store_key", "left_anti").select(
        "store_key", expires_at().alias("expires_at")
    )


def apply_writes(snapshot: DataFrame, writes: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Store state at ``at`` after timed writes ``(store_key, store_value, set_at, ttl_seconds)``.

    A write replaces the snapshot's entry of its key, and of several writes the newest
    wins; entries no longer live at ``at`` are gone.  Applying the writes in one
    step equals applying them one publish at a time, since liveness only
    shrinks with time.
    """
    cols = ["store_key", "store_value", "set_at", "ttl_seconds"]
    both = snapshot.select(*cols).withColumn("_w", F.lit(0)).unionByName(writes.select(*cols).withColumn("_w", F.lit(1)))
    newest = Window.partitionBy("store_key").orderBy(F.col("_w").desc(), F.col("set_at").desc(), F.col("store_value").desc())
    latest = both.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "_w")
    return live_at(latest, at)
