import random
from itertools import combinations

import xxhash

from covisit.llm.components import component_roots
from covisit.llm.simhash import covering_masks, near_duplicates, near_links, one_per_group

DOCS = "doc_id long, text string, bits string, n int"


def slow_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[i : i + size] for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def slow_components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def texts():
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(200)) for _ in range(6)]
    rows = [None, None, "", "one two", "ONE\ttwo", "one two three four five", "É é É é", "\u00a0 \x1c x"]
    for text in base:
        rows.append(text)
        for _ in range(6):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            rows.append(" \n".join(words))
    return rows


def test_groups_equal_brute_force_over_all_pairs(spark):
    rows = [(i * 3 % 50, t, "x", 1) for i, t in enumerate(texts())]
    rows += [rows[9], (None, rows[9][1], "x", 1)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = [slow_fingerprint(t) for _, t, _, _ in rows]
    links = [(a, b) for a, b in combinations(set(prints), 2) if (a ^ b).bit_count() <= 4]
    assert links
    root = slow_components(links, set(prints))
    first = {r: min(d for (d, *_), p in zip(rows, prints) if d is not None and root[p] == r) for r in set(root.values())}
    want = [(d, f"{p:016x}", first[root[p]]) for (d, *_), p in zip(rows, prints)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_every_set_of_four_bits_avoids_a_mask():
    masks = covering_masks(4)
    rng = random.Random(1)
    for _ in range(20_000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(mask & bits == 0 for mask in masks)


def test_large_buckets_are_split_without_losing_links(spark):
    rng = random.Random(2)
    values = {sum(1 << i for i in rng.sample(range(12), 5)) for _ in range(400)} | {1 << 40}
    df = spark.createDataFrame([(v,) for v in values], "bits long")
    want = slow_components([(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2], values)
    links = [tuple(r) for r in near_links(df, radius=2, block=16).collect()]
    assert all((a ^ b).bit_count() <= 62 for a, b in links)
    assert slow_components(links, values) == want


def test_long_chains_and_stars_have_one_root(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(7, 7), (None, 3), (5, 6)]
    rng.shuffle(edges)
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(300)}}


def test_one_document_of_each_group_stays(spark):
    rows = [(2, "a b c d e", "", 0), (1, "a b c d e", "", 0), (3, "v w x y z", "k", 5)]
    kept = one_per_group(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2]]
    assert one_per_group(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_without_an_id_of_their_own_count_by_themselves(spark):
    rows = [(None, "a b c d e", "", 0), (None, "k l m n o", "", 1), (None, "k l m n o", "", 1), (7, "v w x y z", "", 2), (7, "f g h i j", "", 3), (7, "f g h i j", "", 3)]
    rows += [(9, "f g h i j", "", 4), (None, "v w x y z", "", 5), (3, "q r s t u", "", 6), (7, "q r s t u", "", 7)]
    kept = one_per_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.n for r in kept) == [0, 1, 2, 3, 6]
