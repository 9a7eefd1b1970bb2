"""Properties of the computation against a brute-force Python version on generated input."""

from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from covisit.plans.related import pair_totals, related_items
from tests.helpers import interactions, rows

users = st.sampled_from(["u1", "u2", "u3", "u4", "u5", "U1", "", "\\N"])
items = st.sampled_from(["1", "10", "9", "a", "B", " 2", "２", "x"])
data = st.lists(st.tuples(users, items), min_size=0, max_size=60)


def brute_totals(pairs, lo, hi):
    baskets = defaultdict(set)
    for u, i in pairs:
        baskets[u].add(i)
    totals = Counter()
    for basket in baskets.values():
        if lo <= len(basket) <= hi:
            for a, b in combinations(sorted(basket, key=lambda s: s.encode()), 2):
                totals[(a, b)] += 1
    return totals


def brute_top_k(pairs, lo, hi, support, k):
    edges = defaultdict(list)
    for (a, b), n in brute_totals(pairs, lo, hi).items():
        if n >= support:
            edges[a].append((b, n))
            edges[b].append((a, n))
    out = []
    for item, partners in edges.items():
        ranked = sorted(partners, key=lambda p: (-p[1], p[0].encode()))[:k]
        out += [(item, nb, n, r) for r, (nb, n) in enumerate(ranked, 1)]
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=data, lo=st.integers(1, 3), hi=st.integers(3, 6), support=st.integers(1, 3), k=st.integers(1, 4))
def test_related_items_equal_brute_force(spark, pairs, lo, hi, support, k):
    df = interactions(spark, pairs)
    assert rows(related_items(df, lo, hi, support, k)) == brute_top_k(pairs, lo, hi, support, k)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=data)
def test_totals_law_and_order_invariance(spark, pairs):
    df = interactions(spark, pairs)
    got = rows(pair_totals(df))
    want = sorted(((a, b, n) for (a, b), n in brute_totals(pairs, 2, 99).items()), key=repr)
    assert got == want
    baskets = defaultdict(set)
    for u, i in pairs:
        baskets[u].add(i)
    assert sum(n for _, _, n in got) == sum(len(b) * (len(b) - 1) // 2 for b in baskets.values() if 2 <= len(b) <= 99)
    shuffled = interactions(spark, list(reversed(pairs)) + pairs).repartition(3)
    assert rows(pair_totals(shuffled)) == got


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=data, support=st.integers(1, 3))
def test_hashed_and_string_keys_agree(spark, pairs, support):
    df = interactions(spark, pairs)
    assert rows(related_items(df, 2, 5, support, 3, hash_ids=True)) == rows(related_items(df, 2, 5, support, 3, hash_ids=False))
