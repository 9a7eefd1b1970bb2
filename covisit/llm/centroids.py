"""Clustering of vectors around centroids, in exact integer arithmetic on bit planes.

A vector's 64 integer components are stored as bit planes: one 64-bit word for each binary
digit.  The inner product of two vectors is the sum, over all pairs of their planes, of the
number of bits that both have, times the digits' weights; distances follow from it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.stored import stored
from covisit.shipping import ship_by_value

SIZE = 64
#: Components of up to so many bits have distances that fit into 64 bits.
MOST_PLANES = 28

ship_by_value(__name__)


def digits(planes: int) -> np.ndarray:
    """Weights of the binary digits; the last one is the sign's."""
    weights = 1 << np.arange(planes)
    weights[-1] *= -1
    return weights


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of 64 integers, one 64-bit word for each."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(packed: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` was given."""
    bits = np.unpackbits(np.ascontiguousarray(packed)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("rps,p->rs", bits, digits(packed.shape[1]))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of packed rows; ``a`` and ``b`` are broadcast against each other."""
    weights = digits(a.shape[-1])
    return sum(wa * wb * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64) for i, wa in enumerate(weights) for j, wb in enumerate(weights))


def closest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each packed vector (ties: the first) and the squared distance."""
    apart = products(vectors, vectors)[:, None] + products(centres, centres) - 2 * products(vectors[:, None], centres[None])
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(best)), best]


def packed_vectors(table: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, planes)`` of every vector of 64 components ``floor(scale * x)``.

    Vectors of another length and those with null or non-finite components are left out.
    Components too large for exact distances raise an error.
    """
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    usable = (F.size(vector) == SIZE) & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = table.where(F.col(vector).isNotNull() & usable)
    most = rows.agg(F.max(F.array_max(F.transform(vector, lambda v: F.abs(v.cast("double") * scale))))).first()[0] or 0
    planes = int(most + 1).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components of up to {most:.3g} are too large for exact distances")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            data = [row.tobytes() for row in pack(values, planes)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(data, pa.binary())], ["vec_id", "planes"])

    rows = rows.select(F.col(vec_id).alias("vec_id"), x.alias("x"))
    return rows.mapInArrow(run, rows.select("vec_id", F.lit(b"").alias("planes")).schema)


def words(planes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(planes), "<u8").reshape(len(planes), -1)


def clusters(vectors: DataFrame, first: Column, k: int, rounds: int) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` per packed vector.

    The ``k`` vectors that come first in the order of ``first`` are the first centroids; there are
    fewer clusters if there are fewer vectors.  Each round moves every centroid to the mean of its
    vectors, rounded down; one without vectors stays.  Distances are squared, and summed as
    inertia over the cluster and over all vectors.  Repeated rows and ids each count.
    """
    vectors = stored(vectors, "planes")
    spark = vectors.sparkSession
    chosen = [bytes(r.planes) for r in vectors.orderBy(first, "planes").limit(k).collect()]  # k rows
    if not chosen:
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "array(0L) AS centroid")
    centres = words(chosen)
    count, planes = centres.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros(count, np.int64), np.zeros((count, SIZE), np.int64)
        for batch in batches:
            if len(batch):
                rows = words(batch["planes"].tolist())
                best, values = closest(rows, centres)[0], unpack(rows)
                for i in np.unique(best):
                    n[i] += (best == i).sum()
                    total[i] += values[best == i].sum(axis=0)
        yield pd.DataFrame({"cluster": np.flatnonzero(n), "n": n[n > 0], "total": list(total[n > 0])})

    for _ in range(rounds):
        added = vectors.select("planes").mapInPandas(sums, "cluster int, n long, total array<long>").groupBy("cluster")
        means = added.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(SIZE))).alias("total")).collect()  # k rows at most
        values = unpack(centres)
        for row in means:
            values[row.cluster] = np.array(row.total) // row.n
        centres = pack(values, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                best, apart = closest(words(batch["planes"].to_pylist()), centres)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best, pa.int32()), pa.array(apart)], ["vec_id", "cluster", "distance"])

    schema = vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance").schema
    assigned = stored(vectors.mapInArrow(assign, schema), "clusters")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    values, total = unpack(centres).tolist(), sum(inertia.values())
    found = [(i, inertia[i], total, values[i]) for i in sorted(inertia)]
    found = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
