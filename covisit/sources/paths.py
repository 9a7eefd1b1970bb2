"""File-system checks through Hadoop's FileSystem API.

Works for every scheme the cluster's Hadoop client knows (hdfs, s3a, gs,
abfs, file), so day folders and commit markers are checked where they live.
Only metadata calls are made on the Spark driver; data never passes through it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of ``path``; without a scheme it lies on the cluster's default file system."""
    fs, hpath = _fs_and_path(spark, path)
    uri = str(fs.makeQualified(hpath).toString())
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """A folder counts as committed once its job wrote the success marker."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a commit marker of our own)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
