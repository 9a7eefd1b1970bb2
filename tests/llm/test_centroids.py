import numpy as np
import pytest
from pyspark.sql import functions as F

from covisit.llm.centroids import clusters, pack, packed_vectors, products, unpack

TABLE = "vec_id long, embedding array<float>, cluster string, distance int"


def brute_force(values, k, rounds):
    """Lloyd's rounds on plain integers, the first ``k`` rows being the first centroids."""
    centres = values[:k].copy()
    for turn in range(rounds + 1):
        apart = ((values[:, None] - centres[None]) ** 2).sum(2)
        best = apart.argmin(1)
        if turn < rounds:
            for i in set(best.tolist()):
                own = values[best == i]
                centres[i] = own.sum(0) // len(own)
    return best, apart.min(1), centres


@pytest.mark.parametrize("planes", [2, 9, 28])
def test_planes_give_values_and_products_back(planes):
    rng = np.random.default_rng(planes)
    values = rng.integers(-(1 << planes - 1), 1 << planes - 1, (50, 64))
    packed = pack(values, planes)
    assert (unpack(packed) == values).all()
    assert (products(packed[:, None], packed[None]) == values @ values.T).all()


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(5, 64))[rng.integers(0, 5, 300)] * 0.1 + rng.normal(size=(300, 64)) * 0.1).astype(np.float32)
    x[100:150] = x[0]
    table = spark.createDataFrame([(i, v.tolist(), "", 0) for i, v in enumerate(x)], TABLE).repartition(5)
    best, apart, centres = brute_force(np.floor(x.astype(float) * 256).astype(int), 7, 4)
    got = clusters(packed_vectors(table, 256), F.col("vec_id"), 7, 4).orderBy("vec_id").collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in got] == list(zip(range(300), best, apart))
    assert all(r.centroid == centres[r.cluster].tolist() for r in got)
    assert all(r.cluster_inertia == apart[best == r.cluster].sum() and r.inertia == apart.sum() for r in got)


def test_odd_vectors_and_small_tables(spark):
    one = [1.0] * 64
    rows = [(1, one), (2, None), (3, one[:63]), (4, one[:63] + [None]), (5, one[:63] + [float("nan")]), (6, one[:63] + [float("-inf")]), (7, [0.0] * 64), (1, one), (None, one), (2**60 + 1, [-0.001] * 64)]
    table = spark.createDataFrame([(i, v, "s", 0) for i, v in rows], TABLE)
    got = clusters(packed_vectors(table, 256), F.col("vec_id"), 40, 5).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.distance) for r in got) == [(False, 1, 0), (False, 1, 0), (False, 7, 0), (False, 2**60 + 1, 0), (True, 0, 0)]
    empty = clusters(packed_vectors(table.limit(0), 256), F.col("vec_id"), 40, 5)
    assert empty.count() == 0 and empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    with pytest.raises(ValueError, match="too large"):
        packed_vectors(spark.createDataFrame([(1, [1e9] * 64, "", 0)], TABLE), 256)
