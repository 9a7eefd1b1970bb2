from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from covisit.llm import filter_audit
from covisit.llm.filter_audit import audit, failed_checks, failing_texts, union_sizes

DOCS = "doc_id long, text string, source string, good string"


@given(st.lists(st.sets(st.integers(0, 40)), max_size=4))
def test_union_sizes_equal_sets(sets):
    got = union_sizes([np.array(sorted(s), np.int64) for s in sets])
    assert got == [len(set().union(*(s for i, s in enumerate(sets) if pick >> i & 1))) for pick in range(2 ** len(sets))]


def test_checks_at_their_limits():
    words = [f"w{i}" for i in range(200)]
    assert failed_checks(" ".join(words)) == (False, False, False, False)
    assert failed_checks(" ".join(words[:199])) == (True, False, False, False)
    assert failed_checks(" ".join(words[:100] * 2)) == (False, False, False, False)
    assert failed_checks(" ".join(words[:99] + words[:1] + words[:100])) == (False, False, False, False)
    assert failed_checks(" ".join(words[:99] * 3)) == (False, True, False, False)
    assert failed_checks("é" * 98 + "AB") == (True, False, False, False)
    assert failed_checks("é" * 97 + "ABC") == (True, False, True, False)
    assert failed_checks("a|b") == (True, False, False, True)
    assert failed_checks("") == (True, False, False, False)
    assert failed_checks("a b a b") == (True, False, False, False)


def brute_force(rows, names, outcomes):
    """Each filter applied to the rows that are left, order by order."""
    out = {}
    for part in {r["part"] for r in rows}:
        own = [r for r in rows if r["part"] == part]
        shapley = dict.fromkeys(names, 0)
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[name]]
                left = [r for r in left if not r[name]]
                shapley[name] += len(gone)
                alone = sum(bool(r[name]) and not any(r[n] for n in names if n != name) for r in own)
                out[part, "".join(order), step] = [len(left), len(gone), sum(bool(r[name]) for r in own) - len(gone), alone, *(sum(bool(r[o]) for r in gone) for o in outcomes)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_every_order_equals_filtering_in_turn(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 5)
    rng = np.random.default_rng(4)
    rows = [{"row": i * 3, "part": "hot" if rng.random() < 0.5 else f"p{i % 3}", **{c: None if rng.random() < 0.1 else bool(rng.random() < 0.4) for c in ["x", "y", "z", "good"]}} for i in range(400)]
    table = spark.createDataFrame(rows, "row long, part string, x boolean, y boolean, z boolean, good boolean")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit(table, "xyz", ["good"]).collect()}
    assert got == brute_force(rows, "xyz", ["good"])
    assert audit(table.limit(0), "xyz", ["good"]).count() == 0


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(5, long, "a", "x"), (3, long, None, "x"), (3, long, None, "x"), (7, None, "", "x"), (9, "", "a", None), (None, long, "a", "x"), (2**60 + 1, long, "a", "x"), (4, "A$ b", "b", "x")]
    got = sorted(failing_texts(spark.createDataFrame(rows, DOCS)).drop("row").collect(), key=str)
    want = [
        (3, "", False, False, False, False, False),
        (3, "", False, False, False, False, False),
        (4, "b", True, False, True, True, False),
        (5, "a", False, False, False, False, True),
        (7, "", True, False, False, False, False),
        (9, "a", True, False, False, False, True),
        (2**60 + 1, "a", False, False, False, False, True),
        (None, "a", False, False, False, False, False),
    ]
    assert sorted((r.doc_id, r.part, r.A, r.B, r.C, r.D, r.E) for r in got if r.doc_id) == sorted(want[:-1])
    assert [(r.doc_id, r.part, r.E) for r in got if r.doc_id is None] == [(None, "a", False)]
