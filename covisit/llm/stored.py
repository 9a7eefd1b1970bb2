"""Steps of a job written to the shared work folder, so that later steps don't depend on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from covisit.session import new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, written as Parquet and read again.

    Shuffle files of this step go as soon as it is written: nothing reads them any more, and
    the disk needs room for one step only.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, label)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)
