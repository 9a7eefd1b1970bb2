"""Connected components of a large graph, by alternating star contractions.

Every round re-hangs nodes below the smallest neighbour they know: first each node's
larger neighbours, then its smaller ones.  The number of edges never grows, depth shrinks
quickly even for long chains, and a node's neighbours are never gathered in one task.
Each round is written to the shared work folder, which cuts the lineage and survives
lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.session import new_run_dir


def _rehang(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = edges.join(low, "a")
    kept = joined.where("b > a") if larger else joined
    moved = kept.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.unionByName(low.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``): the component's smallest node.

    Loops, repeated edges and edges with a null end are ignored; a root has its own row.
    """
    spark = edges.sparkSession
    work = new_run_dir(spark, "components")
    edges = edges.select("a", "b").where("a != b").distinct()
    seen, turn = None, 0
    while True:
        edges = _rehang(_rehang(edges, larger=True), larger=False)
        edges.write.parquet(f"{work}/{turn}")
        edges = spark.read.parquet(f"{work}/{turn}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
