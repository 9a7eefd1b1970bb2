"""Day, hour and age arithmetic for zone-less timestamps.

Run dates and anchor hours are parameters of a job, so they are resolved once,
strictly, on the Spark driver and enter the plan as literals.  Time filters are
written as half-open ranges on the raw timestamp column so Catalyst pushes
them into the Parquet scan; nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_RE = re.compile(r"^\d{10}$")
_DAY_RE = re.compile(r"^\d{8}$")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000


def parse_date(value: str | dt.date) -> dt.date:
    """A run date as ``yyyy-MM-dd``, ``yyyyMMdd`` or a date; anything else raises."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if _DAY_RE.match(text):
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def parse_hour(anchor: str) -> dt.datetime:
    """Parse a ``yyyyMMddHH`` anchor strictly; impossible hours such as ``2025023000`` raise."""
    text = str(anchor)
    if not _HOUR_RE.match(text):
        raise ValueError(f"anchor hour must be yyyyMMddHH, got {anchor!r}")
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H")
    except ValueError as exc:
        raise ValueError(f"not a real hour: {anchor!r}") from exc


def parse_timestamp(value: str | dt.datetime) -> dt.datetime:
    """A reference time as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` or a datetime."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def day_of(run_date: str | dt.date, days_ago: int) -> dt.date:
    """The calendar day ``days_ago`` days before ``run_date``."""
    return parse_date(run_date) - dt.timedelta(days=days_ago)


def day_name(day: dt.date) -> str:
    """Folder name of a day: ``yyyyMMdd``."""
    return day.strftime("%Y%m%d")


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal (constant-folded, so comparisons push down)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def in_range(ts: str | Column, start: dt.datetime | dt.date, end: dt.datetime | dt.date) -> Column:
    """``start <= ts < end``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970 of a TIMESTAMP_NTZ, the fraction of a second dropped."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)
    # Floor division, so a fraction is always dropped toward the earlier second.
    # The difference is an exact multiple of a million, so the division is exact.
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def age_hours(ts: str | Column, as_of: str | dt.datetime) -> Column:
    """Signed whole hours from ``ts`` to ``as_of``: seconds / 3600, truncated toward zero.

    Fractions of a second are dropped from both times first.
    """
    ref = parse_timestamp(as_of)
    ref_seconds = int((ref.replace(microsecond=0) - dt.datetime(1970, 1, 1)).total_seconds())
    delta = F.lit(ref_seconds).cast("bigint") - epoch_seconds(ts).cast("bigint")
    return _div(delta, 3600)


def _div(numerator: Column, denominator: int) -> Column:
    """Integer division truncated toward zero."""
    return F.when(numerator >= 0, F.floor(numerator / denominator)).otherwise(-F.floor(-numerator / denominator)).cast("bigint")


def age_window(as_of: str | dt.datetime, min_hours: int, max_hours: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range whose ages lie in ``[min_hours, max_hours]``.

    The range is exact for :func:`age_hours`; it lets the filter reach the scan.
    """
    ref = parse_timestamp(as_of).replace(microsecond=0)
    one_s = dt.timedelta(seconds=1)

    def earliest_second(h: int) -> dt.datetime:
        # smallest whole second s with trunc((ref - s) / 3600) <= h
        if h >= 0:
            return ref - dt.timedelta(hours=h + 1) + one_s
        return ref - dt.timedelta(hours=h)

    def latest_second(h: int) -> dt.datetime:
        # largest whole second s with trunc((ref - s) / 3600) >= h
        if h > 0:
            return ref - dt.timedelta(hours=h)
        return ref - dt.timedelta(hours=h - 1) - one_s

    return earliest_second(max_hours), latest_second(min_hours) + one_s
