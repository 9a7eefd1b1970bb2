"""Interactions: (user_id, item_id) rows, from typed tables or raw log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.text import log_field_count, log_fields
from covisit.operators.columns import ITEM, USER


def interactions(
    df: DataFrame,
    user: str | Column,
    item: str | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Project any table to ``(*by, user_id, item_id)`` with string ids.

    Ids are compared as exact strings, so numeric ids are written as decimal
    text ('10' sorts before '9').  Rows with a null user or item are dropped so
    anonymous rows never merge into one basket.
    """
    u = F.col(user) if isinstance(user, str) else user
    i = F.col(item) if isinstance(item, str) else item
    return (
        df.select(*by, u.cast("string").alias(USER), i.cast("string").alias(ITEM))
        .where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    )


def parse_log_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("log_day",)) -> DataFrame:
    """Raw log lines -> interactions.

    Trailing 0x01 bytes are removed, the line is split at every 0x01, and only
    lines with exactly three fields are kept; field 1 is the user and field 2
    the item.  Nothing is trimmed or case-folded and the third field is dropped.
    """
    fields = log_fields(line_col)
    keep = [c for c in keep if c in lines.columns]
    return (
        lines.where(log_field_count(line_col) == 3)
        .select(*keep, fields[0].alias(USER), fields[1].alias(ITEM))
    )


def with_field_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields``: the field count the log parser sees (0 for an empty line)."""
    return lines.withColumn("fields", log_field_count(line_col))


def rejected_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines the log parser rejects (field count other than 3), with their field count."""
    return with_field_count(lines, line_col).where(F.col("fields") != 3)
