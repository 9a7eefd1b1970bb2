"""Spark session settings and the shared work folder of a job.

Jobs that write intermediate or final files put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage visible to every
executor).  It is read from the session; callers set it, this module never
invents one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast of small sides), zone-free time handling,
# top-k pushdown through the window group limit and a disk-backed state store.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    # Streaming state (de-duplication keys, per-cookie baskets) lives off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "covisit", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode (every executor is
    this machine), a fresh folder is created and registered; on a cluster an
    unset setting raises, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write files")
        root = tempfile.mkdtemp(prefix="covisit-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/covisit-{label}-{uuid.uuid4().hex[:12]}"
