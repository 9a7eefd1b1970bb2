"""Nearest vectors by inner product, found through multi-index hashing.

Vectors get binary codes from a learned rotation.  A code is cut into substrings, each with
its own index.  Codes within a Hamming radius *r* differ by at most ``r // parts`` bits in
one of the substrings, so looking up the query's substrings with that many bits flipped
retrieves every code within the radius; their vectors are then ranked exactly.

Queries meet the table in blocks: every task holds one block of each, whatever the sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.shipping import ship_by_value

#: Vectors that the rotation and the radius are learned from, vectors and queries in a block.
SAMPLE, ROWS, QUERIES = 8_000, 16_384, 1_024
#: Bits of a code and of each substring, rounds of learning, share of true neighbours within the radius.
BITS, PART, ROUNDS, WITHIN = 64, 8, 30, 0.95

ship_by_value(__name__)


@dataclass
class Coder:
    """A learned rotation, the longest vector's length and the search radius."""

    rotation: np.ndarray
    longest: float
    radius: int = BITS

    def lifted(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors of equal length whose angles order as the inner products do."""
        x = x / self.longest
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(1 - (x**2).sum(1), 0))
        return np.column_stack([x, rest])

    def codes(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """One byte for each substring."""
        return np.packbits(self.lifted(x, query) @ self.rotation > 0, axis=1)


def learn(sample: np.ndarray, longest: float, k: int) -> Coder:
    """Rotates towards the corners of the cube, then sets the radius by the sample's true neighbours."""
    rng = np.random.default_rng(3)
    coder = Coder(np.empty(0), longest)
    lifted = coder.lifted(sample)
    size = max(lifted.shape[1], BITS)
    padded = np.pad(lifted, ((0, 0), (0, size - lifted.shape[1])))
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0][:, :BITS]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(padded.T @ np.sign(padded @ rotation), full_matrices=False)
        rotation = left @ right
    coder.rotation = rotation[: lifted.shape[1]]
    asked = rng.choice(len(sample), min(len(sample), 200), replace=False)
    products = sample[asked] @ sample.T
    products[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-products, axis=1)[:, : min(k, len(sample) - 1)]
    if near.size:
        apart = np.bitwise_count(coder.codes(sample[asked], True)[:, None] ^ coder.codes(sample)[near]).sum(2)
        coder.radius = int(np.quantile(apart, WITHIN))
    return coder


class SubstringIndex:
    """The rows of a block by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order)]
        self.flips = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) <= r) for r in range(PART + 1)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        each, over = divmod(radius, len(code))
        for i, value in enumerate(code):  # the first substrings may differ by one bit more than the others
            reach = each if i <= over else each - 1
            if reach >= 0:
                for probe in self.flips[min(reach, PART)] ^ value:
                    found[self.order[i][self.starts[i][probe] : self.starts[i][probe + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, coder: Coder, k: int) -> pd.DataFrame:
    """Each query's best ``k`` of the rows; the radius widens for queries that find fewer."""
    found = []
    if len(rows) and len(queries):
        ids, x, q = rows["vec_id"].to_numpy(), np.stack(rows["x"]).astype(float), np.stack(queries["x"]).astype(float)
        index = SubstringIndex(coder.codes(x))
        for query_id, vector, code in zip(queries["vec_id"], q, coder.codes(q, True)):
            radius = coder.radius
            while True:
                near = index.within(code, radius)
                near = near[ids[near] != query_id]
                if len(near) >= k or radius >= BITS:
                    break
                radius = min(radius + 4, BITS)
            score = (x[near] * vector).sum(1)
            best = np.lexsort([ids[near], -score])[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(vec_id, x)``, a row for each id: without null, zero and non-finite vectors.

    Of different vectors with one id, the smallest counts.
    """
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("x")).where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~bad)
    return rows.where(F.exists("x", lambda v: v != 0)).groupBy("vec_id").agg(F.min("x").alias("x"))


def nearest(table: DataFrame, asks: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest inner products found.

    ``asks`` says of a ``vec_id`` whether it is a query; all other rows are its candidates.
    All vectors must have one length.  Ties go to the smaller id.  An empty table gives no rows.
    """
    rows = usable_vectors(table, vec_id, vector)
    squares = F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    total, asked, longest = rows.agg(F.count(F.lit(1)), F.count_if(asks), F.max(squares)).first()
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(min(1, SAMPLE / max(total, 1)) * 1_000_000)).select("x")
    learned = [r.x for r in sample.collect()] if total else []
    if not learned:
        learned = [r.x for r in rows.select("x").limit(1).collect()]
    coder = learn(np.array(learned, float), float(np.sqrt(longest)) * (1 + 1e-9), k) if learned else None

    down, across = -(-max(total, 1) // ROWS), -(-max(asked, 1) // QUERIES)
    place = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where(asks).select("vec_id", "x", place(across).alias("a"), every(down).alias("b"))
    right = rows.select("vec_id", "x", place(down).alias("b"), every(across).alias("a"))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        lambda q, r: search_block(q, r, coder, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
