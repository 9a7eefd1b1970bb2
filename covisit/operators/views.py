"""View-event hygiene: repeated deliveries and late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_views(views: DataFrame, id_col: str = "view_id") -> DataFrame:
    """One row per event id; rows sharing an id are copies, so any one of them is kept."""
    return views.dropDuplicates([id_col])


def late_delivery(views: DataFrame, id_col: str = "view_id", ts_col: str = "view_ts", day_col: str = "log_day") -> DataFrame:
    """``(view_day, lag_days, views)``: distinct events per view day and delivery lag.

    Copies of an event share its day and lag, so counting distinct ids per
    group equals counting after de-duplication, with one shuffle.
    """
    view_day = F.to_date(F.col(ts_col))
    lag = F.datediff(F.to_date(F.col(day_col), "yyyyMMdd"), view_day)
    return (
        views.select(view_day.alias("view_day"), lag.cast("int").alias("lag_days"), id_col)
        .groupBy("view_day", "lag_days")
        .agg(F.countDistinct(id_col).cast("long").alias("views"))
    )
