"""Near-duplicate documents by SimHash, linked with covering bit masks.

A document's fingerprint has bit *i* set if more than half of its shingles' hashes have.
Documents whose fingerprints differ in at most ``radius`` bits are linked.  Candidates
come from ``2**(radius+1) - 1`` masks built so that for *any* set of ``radius`` differing
bits some mask avoids all of them: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.components import component_roots
from covisit.llm.stored import stored
from covisit.session import new_run_dir
from covisit.shipping import ship_by_value

SHINGLE, RADIUS, SEED = 4, 4, 42
#: Shingles hashed at a time, and the most fingerprints of a bucket compared in one task.
CHUNK, BLOCK = 200_000, 2048

ship_by_value(__name__)


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats counted; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # both ASCII only
    if not words:
        return 0
    rows = zip(*(islice(words, i, None) for i in range(size))) if len(words) >= size else iter([words])
    votes, total = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, islice(rows, CHUNK)), repeat(SEED)), np.uint64)):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``(doc_id, bits)`` per document: the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, size) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits})

    return docs.select("doc_id", "text").mapInPandas(run, docs.select("doc_id", F.lit(0).cast("long").alias("bits")).schema)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks such that every set of ``radius`` bits lies outside at least one of them.

    Bit *i* gets a non-zero vector over GF(2) of ``radius + 1`` dimensions.  The mask of a
    vector *v* holds the bits whose vectors have an odd product with *v*; ``radius``
    vectors always leave a *v* that is orthogonal to them all.
    """
    count = 2 ** (radius + 1) - 1
    vector = [i % count + 1 for i in range(64)]
    return [sum(1 << i for i in range(64) if (vector[i] & v).bit_count() % 2) for v in range(1, count + 1)]


def link_sorted(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """``(a, b)`` links that connect what lies within the radius, from rows sorted by ``cell``.

    A cell is compared as a whole, also where it spans batches; its links form a forest.
    """
    rest: pd.DataFrame | None = None

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        cell, bits = rows["cell"].to_numpy(), rows["bits"].to_numpy()
        unsigned = bits.view(np.uint64)
        root = np.arange(len(rows))
        at, step = np.arange(len(rows)), 0
        pairs = []
        while len(at):
            step += 1
            at = at[at + step < len(rows)]
            at = at[cell[at] == cell[at + step]]
            near = at[np.bitwise_count(unsigned[at] ^ unsigned[at + step]) <= radius]
            pairs.append(np.stack([near, near + step]))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), int)
        while len(a):  # smallest reachable row, by label passing and pointer jumping
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            root = root[root]
            if (root == before).all():
                break
        moved = np.flatnonzero(root != np.arange(len(rows)))
        return pd.DataFrame({"a": bits[moved], "b": bits[root[moved]]})

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.argmax(rows["cell"].to_numpy() == rows["cell"].iloc[-1])) if len(rows) else 0
        if last:
            yield links(rows.iloc[:last])
        rest = rows.iloc[last:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield links(rest)


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints (``bits``) that connect every near pair.

    A mask's bucket with more than ``block`` fingerprints is dealt out in pairs of blocks,
    so that no task ever holds more than two blocks of it.
    """
    keys = F.array(*(F.struct(F.lit(i).alias("table"), F.lit(m - (m >> 63 << 64)).alias("mask")) for i, m in enumerate(covering_masks(radius))))
    rows = prints.select("bits", F.explode(keys).alias("k")).select("bits", F.xxhash64("k.table", F.col("bits").bitwiseAND(F.col("k.mask"))).alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.xxhash64("bucket", F.least(own, j), F.greatest(own, j))
    )
    cells = rows.select("bits", F.explode(cells).alias("cell")).repartition("cell").sortWithinPartitions("cell")
    return cells.mapInPandas(lambda batches: link_sorted(batches, radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    ``component_id`` is the smallest document id that links lead to, the document's own
    included.  Texts without words, null among them, share fingerprint zero and are linked
    like any others.  Repeated rows and ids each keep a row; null ids never name a component.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "fingerprints")
    with_fingerprints(docs, size).write.parquet(path)
    prints = spark.read.parquet(path)
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = component_roots(near_links(groups.select("bits"), radius))
    groups = groups.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, size: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the first row of each group of near duplicates.

    The smallest ``doc_id`` is first, null last.  Ids may repeat: every row counts by itself.
    """
    rows = stored(docs.select(F.struct(F.col("*")).alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), size, radius)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
