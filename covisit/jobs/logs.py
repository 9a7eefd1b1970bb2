"""Jobs over the raw daily log lines, pair files and committed serving files.

``view_lines`` holds one row per stored log line with its day folder;
``pair_lines`` the lines of stage pair files; ``served_lists`` the committed
serving files, one row per line with its output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.config import DAY_PATTERN, KEY_PREFIX, TTL_SECONDS, Thresholds
from covisit.functions.text import served_entries, strip_prefix
from covisit.functions.time import day_name, day_of
from covisit.jobs.tables import page_view_interactions, read_table
from covisit.operators.columns import ITEM_A, ITEM_B, SCORE
from covisit.operators.interactions import interactions, parse_log_lines
from covisit.operators.pairs import sum_pairs
from covisit.operators import reports, served
from covisit.plans import refresh as plans
from covisit.plans.compaction import compact_pair_files
from covisit.session import new_run_dir
from covisit.sources.day_records import parse_record_lines, read_day_records, write_day
from covisit.sources.kv_store import DirectoryStore
from covisit.sources.logs import LogFolders, LogTable
from covisit.sources.pair_files import parse_pair_lines, read_pairs, write_pairs


def log_table(spark: SparkSession, tables_dir: str) -> LogTable:
    """The view_lines table as a log source (one folder per log_day)."""
    return LogTable(read_table(spark, tables_dir, "view_lines", ["log_day", "line"]))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored log line with its day folder, exactly as stored."""
    return log_table(spark, tables_dir).read_all()


def read_log_day(spark: SparkSession, tables_dir: str, run_date: str = "2025-03-18", days_ago: int = 2) -> DataFrame:
    """Lines of the day ``days_ago`` before ``run_date``; raises when that day has no folder."""
    day = day_name(day_of(run_date, days_ago))
    return log_table(spark, tables_dir).read_day(day).select("line")


def clean_log_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(log_day, user_id, item_id) of every three-field log line, repeats included."""
    return parse_log_lines(read_log_lines(spark, tables_dir))


def quarantine_malformed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split log lines: accepted ones become interactions, rejected ones go to quarantine.

    Both are written under a fresh run folder; returns the quarantined lines
    (log_day, line, fields) read back.
    """
    run = new_run_dir(spark, "quarantine")
    accepted, rejected = f"{run}/interactions", f"{run}/quarantine"
    reports.split_log_lines(read_log_lines(spark, tables_dir), accepted, rejected)
    return spark.read.parquet(rejected).select("log_day", "line", "fields")


def read_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pair events, one per valid pair-file line, not summed."""
    return parse_pair_lines(read_table(spark, tables_dir, "pair_lines", ["line"]))


def pair_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair-file lines summed per written (a, b)."""
    return sum_pairs(read_pair_lines(spark, tables_dir))


def write_pair_lines_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair totals written as text pair files and read back."""
    folder = f"{new_run_dir(spark, 'pairs')}/pair_totals"
    write_pairs(pair_line_totals(spark, tables_dir), folder)
    return read_pairs(spark, folder, value_col=SCORE)


def served_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(out_day, key, value) of every committed serving line."""
    lines = read_table(spark, tables_dir, "served_lists", ["out_day", "line"])
    return parse_record_lines(lines, keep=["out_day"])


def write_day_records(spark: SparkSession, tables_dir: str, day: str = "20250320") -> DataFrame:
    """One day's serving records written to a fresh dated folder and read back."""
    records = served_records(spark, tables_dir).where(F.col("out_day") == day)
    root = f"{new_run_dir(spark, 'records')}/out"
    write_day(records.select("key", "value"), root, day)
    return read_day_records(spark, root, day)


def read_served_lists(spark: SparkSession, tables_dir: str, prefix: str = KEY_PREFIX) -> DataFrame:
    """Committed serving lines parsed back into ranked edges."""
    records = served_records(spark, tables_dir)
    return records.select(
        "out_day",
        strip_prefix("key", prefix).alias("item_id"),
        F.posexplode(served_entries("value")).alias("pos", "entry"),
    ).select(
        "out_day",
        "item_id",
        F.col("entry.neighbor_id").alias("neighbor_id"),
        F.col("entry.score").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def served_list_day_changes(spark: SparkSession, tables_dir: str, old_day: str = "20250330", new_day: str = "20250331") -> DataFrame:
    """Keys added, removed or changed between two consecutive days of served lists."""
    records = served_records(spark, tables_dir)
    return reports.record_changes(
        records.where(F.col("out_day") == old_day), records.where(F.col("out_day") == new_day)
    )


def served_list_churn(spark: SparkSession, tables_dir: str, old_day: str = "20250330", new_day: str = "20250331") -> DataFrame:
    """How much each job's published partner list changed between two days (Jaccard overlap)."""
    edges = read_served_lists(spark, tables_dir)
    return reports.list_churn(edges.where(F.col("out_day") == old_day), edges.where(F.col("out_day") == new_day))


def _newest_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = served_records(spark, tables_dir)
    newest = records.agg(F.max("out_day")).first()[0]
    return records.where(F.col("out_day") == newest)


def recommended_jobs_per_cookie(spark: SparkSession, tables_dir: str, max_items: int = 99, k: int = 100) -> DataFrame:
    """Each cookie's best unseen jobs, by the newest lists of the jobs it viewed."""
    lists = _newest_lists(spark, tables_dir).select(strip_prefix("key").alias("item_id"), served_entries("value").alias("entries"))
    found = served.recommendations(page_view_interactions(spark, tables_dir), lists, max_items, k)
    return found.select(F.col("user_id").alias("cookie_id"), F.col("item_id").alias("job_id"), "score", "rank")


def served_lists_next_day_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors of a listed job also viewed one of its partners, on the day after each output day."""
    partners = F.transform(served_entries("value"), lambda entry: entry["neighbor_id"])
    lists = served_records(spark, tables_dir).select("out_day", strip_prefix("key").alias("item_id"), partners.alias("partners"))
    views = read_table(spark, tables_dir, "page_views", ["cookie_id", "job_id", "view_ts"])
    views = views.withColumn("out_day", F.date_format(F.date_sub(F.to_date("view_ts"), 1), DAY_PATTERN))
    return served.list_hit_rates(interactions(views, "cookie_id", "job_id", ["out_day"]), lists, "out_day")


def pair_file_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's small pair files merged into one total per written pair, in a few files of the day's folder."""
    run = new_run_dir(spark, "compaction")
    lines = read_table(spark, tables_dir, "stage_pair_lines", ["log_day", "line"])
    return compact_pair_files(lines, f"{run}/pairs", f"{run}/staging")


# --- the daily refresh and its stages --------------------------------------------


def daily_related_jobs_refresh(spark: SparkSession, tables_dir: str, run_date: str = "2025-03-16", days_ago: int = 1) -> DataFrame:
    """Yesterday's log folder -> serving records in its output folder and the store.

    Writes under a fresh run folder (output root and a file-backed store) and
    returns the committed records.
    """
    run = new_run_dir(spark, "refresh")
    return plans.refresh(
        spark, log_table(spark, tables_dir), f"{run}/out", run_date, days_ago, store=DirectoryStore(f"{run}/store")
    )


def log_day_to_pair_events(spark: SparkSession, tables_dir: str, run_date: str = "2025-03-16", days_ago: int = 1) -> DataFrame:
    """Stage 1: one log day -> pair event files; returns the events read back."""
    day = day_name(day_of(run_date, days_ago))
    folder = f"{new_run_dir(spark, 'stage1')}/pair_events"
    plans.log_day_to_pair_events(log_table(spark, tables_dir).read_day(day), folder)
    return read_pairs(spark, folder, exact=True)


def pair_events_to_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2: all pair files -> one total per written pair; returns the totals read back."""
    folder = f"{new_run_dir(spark, 'stage2')}/pair_totals"
    write_pairs(pair_line_totals(spark, tables_dir), folder)
    return read_pairs(spark, folder, value_col=SCORE).select(ITEM_A, ITEM_B, SCORE)


def pair_counts_to_served_lists(spark: SparkSession, tables_dir: str, day: str = "20250315") -> DataFrame:
    """Stage 3: pair totals -> top 100 serving records in the day's folder, then the store."""
    run = new_run_dir(spark, "stage3")
    totals = f"{run}/pair_totals"
    write_pairs(pair_line_totals(spark, tables_dir), totals)
    return plans.pair_totals_to_records(spark, totals, f"{run}/out", day, store=DirectoryStore(f"{run}/store"))


def staged_refresh_resume(spark: SparkSession, tables_dir: str, run_date: str = "2025-03-16", days_ago: int = 1) -> DataFrame:
    """The refresh in three checkpointed stages: stopped after stage 1, then resumed."""
    run = new_run_dir(spark, "staged")
    source = log_table(spark, tables_dir)
    args = dict(store=DirectoryStore(f"{run}/store"), ttl_seconds=TTL_SECONDS)
    plans.staged_refresh(spark, source, f"{run}/work", f"{run}/out", run_date, days_ago, stop_after=1, **args)
    return plans.staged_refresh(spark, source, f"{run}/work", f"{run}/out", run_date, days_ago, **args)


def backfill_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the dated serving records of every log folder, each day on its own."""
    run = new_run_dir(spark, "backfill")
    return plans.backfill(spark, log_table(spark, tables_dir), f"{run}/out", f"{run}/staging")


def refresh_text_log_folders(spark: SparkSession, log_root: str) -> DataFrame:
    """The refresh of every folder of text log files under ``log_root``, each day on its own.

    A folder without records, empty or not, leaves an empty output folder and gives one row with
    an empty key and value.
    """
    run, source = new_run_dir(spark, "folders"), LogFolders(spark, log_root)
    records = plans.backfill(spark, source, f"{run}/out", f"{run}/staging")
    days = spark.createDataFrame([(day,) for day in source.days()], "out_day string")
    without = days.join(records.select("out_day").distinct(), "out_day", "left_anti")
    return records.unionByName(without.select("out_day", F.lit("").alias("key"), F.lit("").alias("value")))


# --- run reports -------------------------------------------------------------------


def refresh_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day: lines, cookies, filtered cookies, pair events, pairs and lists."""
    return reports.run_stats(read_log_lines(spark, tables_dir), Thresholds())


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cookies per (log day, distinct-job basket size)."""
    return reports.basket_size_distribution(parse_log_lines(read_log_lines(spark, tables_dir)), by=["log_day"])


def hyperactive_cookies(spark: SparkSession, tables_dir: str, max_items: int = 99) -> DataFrame:
    """Cookies per log day that the basket limit removes, with their line counts."""
    return reports.oversized_users(parse_log_lines(read_log_lines(spark, tables_dir)), max_items, by=["log_day"])


def crawler_traffic_share(spark: SparkSession, tables_dir: str, max_items: int = 99) -> DataFrame:
    """Per log day: valid lines, lines of cookies over the basket limit, and their share."""
    return reports.oversized_share(parse_log_lines(read_log_lines(spark, tables_dir)), max_items, by=["log_day"])


def job_support_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cookies per (log day, job)."""
    return reports.item_support(parse_log_lines(read_log_lines(spark, tables_dir)), Thresholds(), by=["log_day"])
