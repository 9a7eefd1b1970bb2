"""Related jobs over time windows of the typed view table, and view-level reports.

Windows are chosen by when a view happened (``view_ts``) or by the folder it
was delivered in (``log_day``).  Time ranges are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.time import in_range, parse_date, parse_hour, parse_timestamp, ts_literal
from covisit.jobs.tables import read_table
from covisit.operators.interactions import interactions
from covisit.operators.pairs import basket_pairs, count_pairs
from covisit.operators.timeslice import day_slice as _day_slice, hour_slice as _hour_slice, with_age
from covisit.operators.views import dedupe_views, late_delivery
from covisit.plans.related import eligible, related_items, top_neighbors_from_totals

VIEW_COLUMNS = ["view_id", "cookie_id", "job_id", "extra", "view_ts", "log_day"]


def _views(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "page_views", columns or VIEW_COLUMNS)


def _cookie_jobs(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    return interactions(df, "cookie_id", "job_id", by or [])


def day_slice(spark: SparkSession, tables_dir: str, run_date: str = "2025-03-16", days_ago: int = 1, pattern: str = "yyyyMMdd") -> DataFrame:
    """Views of the calendar day ``days_ago`` before ``run_date``, labelled with ``day_key``."""
    return _day_slice(_views(spark, tables_dir), "view_ts", run_date, days_ago, pattern)


def hour_slice(spark: SparkSession, tables_dir: str, anchor: str = "2025031601", hours_ago: int = 3) -> DataFrame:
    """Views of the clock hour ``hours_ago`` before ``anchor``, labelled with hour key and hour of day."""
    return _hour_slice(_views(spark, tables_dir), "view_ts", anchor, hours_ago)


def interaction_age(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-16 00:00:00") -> DataFrame:
    """Every view with its signed age in whole hours at ``as_of``."""
    return with_age(_views(spark, tables_dir, ["view_id", "view_ts"]), "view_ts", as_of).select("view_id", "view_ts", "age_hours")


def related_jobs_by_view_day(spark: SparkSession, tables_dir: str, day: str = "2025-03-15") -> DataFrame:
    """Related jobs from the views that happened on one calendar day, late deliveries included."""
    d = parse_date(day)
    views = _views(spark, tables_dir, ["cookie_id", "job_id", "view_ts"]).where(in_range("view_ts", d, d + dt.timedelta(days=1)))
    return related_items(_cookie_jobs(views))


def related_jobs_by_log_day(spark: SparkSession, tables_dir: str, log_day: str = "20250315") -> DataFrame:
    """Related jobs from the rows delivered in one log folder, whatever their view time."""
    views = _views(spark, tables_dir, ["cookie_id", "job_id", "log_day"]).where(F.col("log_day") == log_day)
    return related_items(_cookie_jobs(views))


def related_jobs_one_hour(spark: SparkSession, tables_dir: str, anchor: str = "2025031521", hours_ago: int = 1) -> DataFrame:
    """Hourly refresh: related jobs from the views of one clock hour before ``anchor``."""
    hour = parse_hour(anchor) - dt.timedelta(hours=hours_ago)
    views = _views(spark, tables_dir, ["cookie_id", "job_id", "view_ts"]).where(in_range("view_ts", hour, hour + dt.timedelta(hours=1)))
    return related_items(_cookie_jobs(views))


def related_jobs_last_24_hours(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-16 00:00:00", max_hours: int = 24) -> DataFrame:
    """Related jobs from views up to ``max_hours`` whole hours old at ``as_of``; later ones are ignored."""
    views = with_age(_views(spark, tables_dir, ["cookie_id", "job_id", "view_ts"]), "view_ts", as_of, 0, max_hours)
    views = views.where(F.col("view_ts") <= ts_literal(parse_timestamp(as_of)))
    return related_items(_cookie_jobs(views))


def related_jobs_week_window(spark: SparkSession, tables_dir: str, start: str = "2025-03-09", days: int = 7) -> DataFrame:
    """Related jobs over a window of days, one basket per cookie across the whole window."""
    d = parse_date(start)
    views = _views(spark, tables_dir, ["cookie_id", "job_id", "view_ts"]).where(in_range("view_ts", d, d + dt.timedelta(days=days)))
    return related_items(_cookie_jobs(views))


def _cookie_day_totals(spark: SparkSession, tables_dir: str, start: str, days: int) -> DataFrame:
    """The window's daily pair totals, summed: baskets are kept by day, but counted together in one shuffle."""
    d = parse_date(start)
    views = (
        _views(spark, tables_dir, ["cookie_id", "job_id", "view_ts"])
        .where(in_range("view_ts", d, d + dt.timedelta(days=days)))
        .withColumn("view_day", F.to_date("view_ts"))
    )
    return count_pairs(basket_pairs(eligible(_cookie_jobs(views, ["view_day"]), by=["view_day"]), keep_user=False))


def summed_daily_pair_counts(spark: SparkSession, tables_dir: str, start: str = "2025-03-09", days: int = 7) -> DataFrame:
    """Per-day pair totals of a window summed per pair (counts user-days, not users)."""
    return _cookie_day_totals(spark, tables_dir, start, days)


def related_jobs_from_summed_days(spark: SparkSession, tables_dir: str, start: str = "2025-03-09", days: int = 7) -> DataFrame:
    """Weekly lists from summed daily pair totals: support cut, mirror, rank, top 100."""
    return top_neighbors_from_totals(_cookie_day_totals(spark, tables_dir, start, days))


def dedupe_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per view event: repeated deliveries removed."""
    return dedupe_views(_views(spark, tables_dir))


def late_view_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct views per (view day, delivery lag in days)."""
    return late_delivery(_views(spark, tables_dir, ["view_id", "view_ts", "log_day"]))
