"""Dated output folders of serving records: ``<root>/<yyyyMMdd>/`` of ``key<TAB>value`` lines.

A day's folder is replaced as a whole by Spark's overwrite save mode, so an
empty result leaves the day empty and other days are never touched.  A folder
counts as committed only once the write job has placed its success marker, so
a stopped run never leaves a partial day that looks complete.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.text import record_key, record_line, record_value
from covisit.sources import paths


def day_folder(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/{day}"


def write_day(records: DataFrame, root: str, day: str) -> str:
    """Replace ``<root>/<day>`` with the records as ``key<TAB>value`` lines."""
    path = day_folder(root, day)
    records.select(record_line("key", "value").alias("value")).write.mode("overwrite").text(path)
    return path


def write_days(
    records: DataFrame, root: str, days: Iterable[str], day_col: str = "out_day", parallel: int = 8
) -> list[str]:
    """Replace each day's folder with that day's records (``records`` carries ``day_col``).

    Pass a materialised table partitioned by day (for example a staged
    Parquet copy) so that each day's write scans only its own partition.  The
    per-day writes are independent Spark jobs, submitted ``parallel`` at a time.
    """
    days = list(days)
    if not days:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(days)))) as pool:
        return list(pool.map(lambda day: write_day(records.where(F.col(day_col) == day), root, day), days))


def parse_record_lines(lines: DataFrame, line_col: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """``key<TAB>value`` lines split at the first tab."""
    return lines.select(*keep, record_key(line_col).alias("key"), record_value(line_col).alias("value"))


def read_day_records(spark: SparkSession, root: str, day: str) -> DataFrame:
    """``(out_day, key, value)`` of one committed day folder."""
    path = day_folder(root, day)
    if not paths.is_committed(spark, path):
        raise FileNotFoundError(f"no committed output for day {day}: {path}")
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_record_lines(lines.select(F.lit(day).alias("out_day"), "line"), keep=["out_day"])


def committed_days(spark: SparkSession, root: str) -> list[str]:
    """Day folders under ``root`` whose write completed."""
    return [d for d in paths.list_subfolders(spark, root) if len(d) == 8 and d.isdigit() and paths.is_committed(spark, day_folder(root, d))]


def read_all_records(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """``(out_day, key, value)`` of every committed day (or of ``days``) in one scan."""
    days = list(committed_days(spark, root) if days is None else days)
    schema = "out_day string, key string, value string"
    if not days:
        return spark.createDataFrame([], schema)
    lines = spark.read.text([day_folder(root, d) for d in days])
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})/[^/]*$", 1)
    return parse_record_lines(lines.select(day.alias("out_day"), F.col("value").alias("line")), keep=["out_day"])
