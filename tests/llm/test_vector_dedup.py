import numpy as np

from covisit.llm import vector_dedup
from covisit.llm.vector_dedup import PolytopeHash, near_duplicate_vectors

TABLE = "vec_id long, embedding array<float>, label string, x int, key string"


def brute_force(rows, threshold=0.93):
    """Links and components of all rows from every pair's cosine."""
    def near(a, b):
        if a[2] is None or a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array(v, np.float32).astype(float) for v in (a[1], b[1]))
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold

    ok = [i for i, r in enumerate(rows) if r[1] and all(v is not None and np.isfinite(v) for v in r[1]) and any(r[1])]
    links = {i: [] for i in range(len(rows))}
    for n, i in enumerate(ok):
        for j in ok[:n]:
            if near(rows[i], rows[j]):
                links[i].append(j)
                links[j].append(i)
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        out.append((rows[i][0], len(links[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def found(spark, rows):
    table = spark.createDataFrame([(*r, 1, "k") for r in rows], TABLE)
    return sorted(tuple(r) for r in near_duplicate_vectors(table).collect())


def test_pairs_at_the_threshold_share_a_bucket():
    rng = np.random.default_rng(8)
    for rows in (1_000, 100_000_000):
        hashes = PolytopeHash(64, rows, 0.93)
        x, y = rng.normal(size=(2, 3000, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(1, keepdims=True) * x
        y = 0.93 * x + np.sqrt(1 - 0.93**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
        met = (hashes.buckets(x)[..., None] == hashes.buckets(y)[:, :, None]).any(axis=(1, 2, 3))
        assert met.mean() > 0.99


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)  # the large groups below are split
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 64))
    rows = []
    for i in range(600):
        near = 0 if i < 150 else i % 12  # one group holds a quarter of the rows
        rows.append((i, (centres[near] + rng.normal(size=64) * rng.choice([0.15, 0.3])).tolist(), "ab"[i % 2]))
    rows += [(1000 + i, rows[3][1], "b") for i in range(40)]
    assert found(spark, rows) == brute_force(rows)


def test_odd_vectors(spark):
    one, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    rows = [(5, one, "a"), (4, one, "a"), (4, one, "a"), (3, one, None), (2, one, "b"), (1, None, "a"), (0, [0.0, 0.0], "a"), (9, [nan, 1.0], "a"), (8, [None, 1.0], "a")]
    rows += [(7, [inf, 1.0], "a"), (6, [], "a"), (10, [1.0, 2.0, 0.0], "a"), (11, [2.0, 4.0], "a"), (12, [-1.0, -2.0], "a"), (13, [1.0] * 100, "a"), (14, [1.0] * 99 + [0.9], "a")]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, []) == []
