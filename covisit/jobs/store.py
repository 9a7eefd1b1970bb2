"""Jobs over the key-value store snapshot and the committed serving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.config import KEY_PREFIX, TTL_SECONDS
from covisit.functions.time import parse_timestamp
from covisit.jobs.logs import log_table, served_records
from covisit.jobs.tables import read_table
from covisit.operators.store import apply_writes, keys_left_to_expire, merge_publish
from covisit.plans.refresh import backfill
from covisit.session import new_run_dir
from covisit.sources.kv_store import DirectoryStore, read_store_state

SNAPSHOT_COLUMNS = ["store_key", "store_value", "set_at", "ttl_seconds"]


def store_keys_left_to_expire(
    spark: SparkSession, tables_dir: str, at: str = "2025-04-01 06:00:00", latest_day: str = "20250331", prefix: str = KEY_PREFIX
) -> DataFrame:
    """Related-job keys live at publish time that the latest publish does not rewrite."""
    snapshot = read_table(spark, tables_dir, "store_snapshot", SNAPSHOT_COLUMNS)
    latest = served_records(spark, tables_dir).where(F.col("out_day") == latest_day)
    return keys_left_to_expire(snapshot, latest, at, prefix)


def store_upsert_with_expiry(
    spark: SparkSession, tables_dir: str, at: str = "2025-04-01 06:00:00", day: str = "20250331", ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Merge one day's records into the store snapshot; returns the live state after publishing.

    The merged state is written as a new snapshot under a fresh run folder
    and read back from there.
    """
    snapshot = read_table(spark, tables_dir, "store_snapshot", SNAPSHOT_COLUMNS)
    records = served_records(spark, tables_dir).where(F.col("out_day") == day)
    path = f"{new_run_dir(spark, 'store')}/snapshot"
    merge_publish(snapshot, records, at, ttl_seconds).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def related_jobs_backfill_with_store(spark: SparkSession, tables_dir: str, at: str = "2025-04-01 06:00:00") -> DataFrame:
    """Every log day's records, with what the store holds for their keys once the newest day is published.

    ``store_value`` is null for keys that are neither published nor live in the earlier store.
    """
    run = new_run_dir(spark, "backfill")
    store = DirectoryStore(f"{run}/store", parse_timestamp(at))
    records = backfill(spark, log_table(spark, tables_dir), f"{run}/out", f"{run}/staging", store=store)
    snapshot = read_table(spark, tables_dir, "store_snapshot", SNAPSHOT_COLUMNS)
    state = apply_writes(snapshot, read_store_state(spark, store.root), at)
    state = state.select(F.col("store_key").alias("key"), "store_value")
    return records.join(state, "key", "left").select("out_day", "key", "value", "store_value")
