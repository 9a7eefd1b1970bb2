"""The ready-made jobs on vectors, addresses and filters, against plain Python versions of their results."""

import hashlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from covisit.llm import jobs, neighbours
from covisit.session import new_run_dir
from tests.llm.test_centroids import brute_force as lloyd
from tests.llm.test_vector_dedup import brute_force as linked


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vectors(spark):
    """90 vectors in a few tight groups with copies, and some that can't be used."""
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(12, 64))[rng.integers(0, 12, 90)] + rng.normal(size=(90, 64)) * 0.2).astype(np.float32)
    x[50:55] = x[20]
    rows = [(n, v.tolist(), "ab"[n % 2] if n % 9 else None) for n, v in enumerate(x)]
    rows += [(100, None, "a"), (120, [float("nan")] * 64, "a"), (140, [], "b")]
    folder = new_run_dir(spark, "vectors")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows, x


def test_similar_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "WITHIN", 1.0)  # all rows are learned from, so this radius holds every neighbour
    folder, _, x = vectors
    found = jobs.similar_vectors(spark, folder).orderBy("query_id", "rank").collect()
    scores = x.astype(float) @ x.astype(float).T
    want = [(q, rank, n) for q in range(0, 90, 20) for rank, n in enumerate(sorted(set(range(90)) - {q}, key=lambda n: (-round(scores[q, n], 9), n))[:20], 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == want
    assert np.allclose([r.score for r in found], [scores[q, n] for q, _, n in want], rtol=1e-12)


def test_vector_clusters(spark, vectors):
    folder, _, x = vectors
    order = sorted(range(90), key=lambda n: sha(f"2:{n}"))
    best, apart, centres = lloyd(np.floor(x[order].astype(float) * 256).astype(int), 40, 5)
    digests = [sha(",".join(map(str, c))) for c in centres.tolist()]
    want = sorted((n, c, d, apart[best == c].sum(), apart.sum(), digests[c]) for n, c, d in zip(order, best, apart))
    assert [tuple(r) for r in jobs.vector_clusters(spark, folder).orderBy("vec_id").collect()] == want


def test_near_duplicate_vectors(spark, vectors):
    folder, rows, _ = vectors
    found = jobs.near_duplicate_vectors(spark, folder).select("vec_id", "n_links", "component_id", "kept").orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(*r, r[0] == r[2]) for r in linked(rows)]
    assert not all(r.kept for r in found)


def test_url_verdicts(spark):
    # The addresses are made up for the test.
    want = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://www.example.com/de/1": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/casino/": ("x.org", "/fr/casino/", "org/fr/", "allow"),
        "http://x.com/casino/": ("x.com", "/casino/", None, "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    folder = new_run_dir(spark, "pages")
    spark.createDataFrame(list(enumerate(want)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    found = jobs.url_verdicts(spark, folder).select("host", "path", "rule", "verdict", "page_id").orderBy("page_id").collect()
    assert [tuple(r)[:4] for r in found] == list(want.values())


def test_text_filter_audit(spark):
    many = " ".join(f"w{n}" for n in range(200))
    texts = [many, many, "short", "short", None, "", many + " 5%", "ab " * 300, "ABC " * 200, many.replace("w", "W") + " | ", "A & B"]
    docs = [(n, "xy"[n % 2] if n % 5 else None, text) for n, text in enumerate(texts)]
    labels = {n: (n % 3 == 0, n % 4 == 0) for n in range(0, len(texts) - 1)}
    folder = new_run_dir(spark, "audit")
    spark.createDataFrame(docs, "doc_id long, source string, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(good), int(toxic)) for n, (good, toxic) in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    fails, parts = {}, {}
    for n, source, text in docs:
        text = text or ""
        words = text.split()
        rules = [len(words) < 200, 2 * len(set(words)) < len(words), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), set(text) & set("#$%&*|"), text in [t or "" for t in texts[:n]]]
        fails[n] = {name for name, failed in zip("ABCDE", rules) if failed}
        parts.setdefault(source or "", []).append(n)
    want, shares = [], Counter()
    for part, own in parts.items():
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                failing = {n for n in own if name in fails[n]}
                out = failing & left
                left -= out
                shares[part, name] += len(out)
                lost = [sum(labels.get(n, (0, 0))[i] for n in out) for i in (0, 1)]
                want.append((part, "".join(order), step, len(left), len(out), len(failing - out), sum(fails[n] == {name} for n in own), *lost))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = sorted(tuple(r) for r in jobs.text_filter_audit(spark, folder).select(columns).collect())
    assert found == sorted((*row, shares[row[0], row[1][row[2] - 1]]) for row in want)
