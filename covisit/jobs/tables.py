"""Loading the Parquet tables a job reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally selecting columns up front."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def page_view_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_views as (user_id = cookie_id, item_id = job_id), all days."""
    from covisit.operators.interactions import interactions

    views = read_table(spark, tables_dir, "page_views", ["cookie_id", "job_id"])
    return interactions(views, "cookie_id", "job_id")
