"""Near-duplicate vectors by cosine, found through cross-polytope hashing.

A hash rotates a vector with random signs and fast Hadamard transforms, and takes the axis it
then lies closest to.  A bucket is made of several hashes.  Every vector goes to its likeliest
few buckets in each of several tables; how many tables it takes is worked out from the chance
that two vectors at the threshold share a bucket.  Vectors that do are compared exactly.

Equal vectors are one node with a weight, and each linked pair is counted in one bucket only,
so a bucket returns a row for each of its vectors, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.components import component_roots
from covisit.llm.stored import stored
from covisit.shipping import ship_by_value

THRESHOLD = 0.93
#: Buckets of a vector in each table, and the share of pairs at the threshold that may be missed.
PROBES, MISSED = 8, 0.001
#: Smallest width of a rotation, and the most vectors of a bucket in one block.
WIDTH, BLOCK = 64, 1024

ship_by_value(__name__)


def rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows after three rounds of random signs and a fast Hadamard transform; lengths grow alike."""
    for flips in signs:
        x, half = x * flips, 1
        while half < x.shape[1]:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
    return x / np.sqrt(x.shape[1]) ** len(signs)


class PolytopeHash:
    """Buckets of vectors with up to ``width`` components."""

    def __init__(self, width: int, rows: int, threshold: float) -> None:
        hashes = 1
        while (2 * width) ** hashes < 4 * PROBES * rows:  # most buckets hold one vector by chance
            hashes += 1
        # A bucket can be among the likeliest only if few buckets have better axes in every hash.
        ranks = [()]
        for _ in range(hashes):
            ranks = [(*r, i) for r in ranks for i in range(PROBES) if np.prod(np.array(r) + 1) * (i + 1) <= PROBES]
        self.ranks, rng = np.array(ranks), np.random.default_rng(width)
        self.signs = rng.choice([-1.0, 1.0], (1, hashes, 3, width))
        x, y = rng.normal(size=(2, 4000, width))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(axis=1, keepdims=True) * x
        y = threshold * x + np.sqrt(1 - threshold**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
        met = (self.buckets(x)[:, 0, :, None] == self.buckets(y)[:, 0, None, :]).any(axis=(1, 2)).mean()
        tables = 1 if met == 1 else int(np.ceil(np.log(MISSED) / np.log(1 - met)))
        self.signs = rng.choice([-1.0, 1.0], (tables, hashes, 3, width))

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """The likeliest buckets of unit vectors: rows x tables x probes."""
        found = []
        for table, hashes in enumerate(self.signs):
            cost, code = 0.0, np.full((len(x), len(self.ranks)), table)
            for signs, rank in zip(hashes, self.ranks.T):
                turned = rotated(x, signs)
                axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
                near = np.take_along_axis(turned, axes, axis=1)
                cost = cost + ((np.abs(near[:, :1]) - np.abs(near)) ** 2)[:, rank]
                code = code * 2 * x.shape[1] + (2 * axes + (near < 0))[:, rank]
            best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
            found.append(np.take_along_axis(code, best, axis=1))
        return np.stack(found, axis=1)


def width_of(length: int) -> int:
    """Width of the rotation for vectors of this length: a power of two."""
    return max(WIDTH, 1 << int(length - 1).bit_length())


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of unit length, filled up with zeros."""
    x = np.zeros((len(vectors), width))
    for row, vector in zip(x, vectors):
        row[: len(vector)] = vector
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def linked_nodes(rows: pd.DataFrame, hashes: dict[int, PolytopeHash], threshold: float) -> pd.DataFrame:
    """``(node, links, root)`` of whole cells, sorted by ``cell``: the weight of the vectors linked to each, and a node that its links lead to."""
    node, cell, half, kind = (rows[c].to_numpy() for c in ("node", "cell", "half", "kind"))
    first, second, earlier = [], [], np.zeros(len(rows), bool)
    for size, own in rows.groupby(rows["x"].map(len)).indices.items():
        x = np.stack(rows["x"].iloc[own]).astype(float)
        norm, at, step = np.sqrt((x * x).sum(axis=1)), np.arange(len(own)), 0
        pairs = []
        while len(at):
            step += 1
            at = at[at + step < len(own)]
            a, b = own[at], own[at + step]
            same = cell[a] == cell[b]
            at, a, b = at[same], a[same], b[same]
            meet = np.flatnonzero((kind[a] == kind[b]) & ((half[a] == 2) | (half[a] != half[b])))
            i, j = at[meet], at[meet] + step
            near = (x[i] * x[j]).sum(axis=1) / (norm[i] * norm[j]) >= threshold
            pairs.append(np.stack([i[near], j[near]]))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), int)
        if not len(a):
            continue
        # Of all buckets that a pair shares, the first one counts it.
        involved, place = np.unique([a, b], return_inverse=True)
        width = width_of(size)
        codes = hashes[width].buckets(padded(rows["x"].iloc[own[involved]], width))
        bucket = rows["bucket"].to_numpy()[own]
        for start in range(0, len(a), 20_000):
            part = slice(start, start + 20_000)
            left, right = codes[place.reshape(2, -1)[0, part]], codes[place.reshape(2, -1)[1, part]]
            sooner = left < bucket[a[part], None, None]
            owned = ~((left[..., None] == right[:, :, None]) & sooner[..., None]).any(axis=(1, 2, 3))
            first.append(own[a[part][owned]])
            second.append(own[b[part][owned]])
    a, b = (np.concatenate(side) if side else np.empty(0, int) for side in (first, second))
    weight = rows["copies"].to_numpy()
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, a, weight[b])
    np.add.at(links, b, weight[a])
    root = np.arange(len(rows))
    while len(a):  # the first reachable row, by passing labels on and jumping along them
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    found = np.flatnonzero(links)
    return pd.DataFrame({"node": node[found], "links": links[found], "root": node[root[found]]})


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``cell``, cut between cells only."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cell = rows["cell"].to_numpy()
        last = int(np.argmax(cell == cell[-1])) if len(rows) else 0
        if last:
            yield rows.iloc[:last].reset_index(drop=True)
        rest = rows.iloc[last:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def near_duplicate_vectors(table: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row of ``table``.

    Two vectors are linked if they have one label and length and a cosine of ``threshold`` or
    more; ``component_id`` is the smallest ``vec_id`` that links lead to, its own included.  Rows
    without a label and null, empty, zero and non-finite vectors have no links.  Repeated rows and
    ids each count as a vector.
    """
    bad = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("kind").isNotNull() & F.col("x").isNotNull() & ~bad & F.exists("x", lambda v: v != 0)
    kind = F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("kind")
    rows = table.select(F.col(vec_id).alias("vec_id"), kind, F.col(vector).alias("x"))
    # 128 bits that name a label and vector; none for vectors without links.
    rows = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64("kind", "x").alias("a"), F.xxhash64("x", "kind", F.lit(1)).alias("b"))))
    nodes = rows.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"), F.first("kind").alias("kind"), F.first("x").alias("x"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")

    sizes = nodes.groupBy(F.size("x").alias("size")).count().collect()  # a row for each length
    widths: dict[int, int] = {}
    for size, count in sizes:
        widths[width_of(size)] = widths.get(width_of(size), 0) + count
    hashes = {width: PolytopeHash(width, count, threshold) for width, count in widths.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, own in batch.groupby(batch["x"].map(lambda v: width_of(len(v)))).indices.items():
                for start in range(0, len(own), 2000):
                    part = batch.iloc[own[start : start + 2000]]
                    buckets = hashes[width].buckets(padded(part["x"], width)).reshape(len(part), -1)
                    yield pd.DataFrame({"node": part["node"], "kind": part["kind"], "buckets": list(buckets)})

    buckets = nodes.select("node", "kind", "x").mapInPandas(place, "node long, kind long, buckets array<long>")
    buckets = stored(buckets.select("node", "kind", F.explode("buckets").alias("bucket")), "buckets")
    shared = buckets.groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = buckets.join(shared, ["kind", "bucket"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda j: F.struct(
            F.xxhash64("kind", "bucket", F.least(own, j), F.greatest(own, j)).alias("cell"), F.when(own == j, 2).when(own < j, 0).otherwise(1).alias("half")
        ),
    )
    cells = members.select("node", "bucket", F.inline(cells)).join(nodes.select("node", "kind", "copies", "x"), "node")
    cells = cells.repartition("cell").sortWithinPartitions("cell")
    compare = lambda batches: (linked_nodes(cell, hashes, threshold) for cell in whole_cells(batches))
    links = stored(cells.mapInPandas(compare, "node long, links long, root long"), "links")

    roots = component_roots(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.select("key", "node", "copies", "first").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    found = nodes.join(names, "root").select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
