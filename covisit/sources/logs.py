"""Daily interaction logs: one folder of text files per day, or a table of lines.

Two layouts hold the same data, ``(log_day, line)``:

* ``LogFolders``  text files under ``<root>/<yyyyMMdd>/`` (the production layout),
* ``LogTable``    a table with ``log_day`` and ``line`` columns (for example a
  Parquet copy partitioned by day).

Both read one day or all days, and both raise when a requested day has no
input, before any output is touched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.time import day_name, day_of
from covisit.sources import paths


class MissingInputDay(FileNotFoundError):
    """The input of the requested day does not exist."""


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``line``.

    Lines end at ``\n``, ``\r`` or ``\r\n``, as in Hadoop's text input; the
    terminator is dropped and nothing else is changed.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


@dataclass(frozen=True)
class LogFolders:
    """Text logs under ``<root>/<yyyyMMdd>/``."""

    spark: SparkSession
    root: str

    def day_path(self, day: str) -> str:
        return f"{self.root.rstrip('/')}/{day}"

    def days(self) -> list[str]:
        return [d for d in paths.list_subfolders(self.spark, self.root) if len(d) == 8 and d.isdigit()]

    def read_day(self, day: str) -> DataFrame:
        path = self.day_path(day)
        if not paths.exists(self.spark, path):
            raise MissingInputDay(f"no log folder for day {day}: {path}")
        return read_log(self.spark, path).select(F.lit(day).alias("log_day"), "line")

    def read_all(self) -> DataFrame:
        """All day folders; the day comes from each file's parent folder name."""
        pattern = f"{self.root.rstrip('/')}/[0-9]*/"
        lines = self.spark.read.text(pattern)
        day = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})/[^/]*$", 1)
        return lines.select(day.alias("log_day"), F.col("value").alias("line"))


@dataclass(frozen=True)
class LogTable:
    """Log lines held in a table with ``log_day`` and ``line`` columns."""

    table: DataFrame
    day_col: str = "log_day"
    line_col: str = "line"

    def days(self) -> list[str]:
        """Distinct days (a small aggregate: one row per day)."""
        return sorted(r[0] for r in self.table.select(self.day_col).distinct().collect())

    def read_day(self, day: str) -> DataFrame:
        rows = self.table.where(F.col(self.day_col) == day).select(
            F.col(self.day_col).alias("log_day"), F.col(self.line_col).alias("line")
        )
        # The day filter reaches the scan, so this probe reads at most one row group.
        if rows.isEmpty():
            raise MissingInputDay(f"no log lines for day {day}")
        return rows

    def read_all(self) -> DataFrame:
        return self.table.select(F.col(self.day_col).alias("log_day"), F.col(self.line_col).alias("line"))


LogSource = LogFolders | LogTable


def read_day(source: LogSource, run_date: str | dt.date, days_ago: int = 1) -> DataFrame:
    """Lines of the day ``days_ago`` days before ``run_date``; raises when that day is missing."""
    return source.read_day(day_name(day_of(run_date, days_ago)))
