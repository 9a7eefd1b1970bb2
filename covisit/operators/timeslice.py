"""Time slices of an event table: a calendar day, a clock hour, an age window.

Filters are half-open ranges on the raw timestamp column, so they reach the
Parquet scan as pushed filters; labels are computed from the resolved day or
hour once, not per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.config import DAY_PATTERN
from covisit.functions.time import age_hours, age_window, day_of, in_range, parse_hour


def day_slice(
    df: DataFrame,
    ts_col: str,
    run_date: str | dt.date,
    days_ago: int = 1,
    pattern: str = DAY_PATTERN,
) -> DataFrame:
    """Rows of the calendar day ``days_ago`` days before ``run_date``, plus ``day_key``.

    ``d <= ts < d + 1 day``; ``day_key`` is the day formatted with ``pattern``.
    """
    day = day_of(run_date, days_ago)
    key = F.date_format(F.lit(day), pattern)
    return df.where(in_range(ts_col, day, day + dt.timedelta(days=1))).withColumn("day_key", key)


def hour_slice(df: DataFrame, ts_col: str, anchor: str, hours_ago: int) -> DataFrame:
    """Rows of the clock hour ``hours_ago`` hours before ``anchor`` (``yyyyMMddHH``).

    Adds ``hour_key`` (``yyyyMMddHH``) and ``hour_of_day``.  An impossible
    anchor raises before any work is planned.
    """
    hour = parse_hour(anchor) - dt.timedelta(hours=hours_ago)
    return (
        df.where(in_range(ts_col, hour, hour + dt.timedelta(hours=1)))
        .withColumn("hour_key", F.lit(hour.strftime("%Y%m%d%H")))
        .withColumn("hour_of_day", F.lit(hour.hour).cast("int"))
    )


def with_age(
    df: DataFrame,
    ts_col: str,
    as_of: str | dt.datetime,
    min_hours: int | None = None,
    max_hours: int | None = None,
) -> DataFrame:
    """Add ``age_hours``: whole hours from the row's time to ``as_of``, truncated toward zero.

    With ``min_hours``/``max_hours`` only rows whose age lies within them are
    kept; the bounds are also turned into a timestamp range for the scan.
    """
    out = df.withColumn("age_hours", age_hours(ts_col, as_of))
    if min_hours is None and max_hours is None:
        return out
    lo_h = -(10**6) if min_hours is None else min_hours
    hi_h = 10**6 if max_hours is None else max_hours
    start, end = age_window(as_of, lo_h, hi_h)
    return out.where(in_range(ts_col, start, end) & F.col("age_hours").between(lo_h, hi_h))
