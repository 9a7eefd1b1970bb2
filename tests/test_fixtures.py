"""Hand-built cases for each boundary of the computation."""

import pytest
from pyspark.sql import functions as F

from covisit.operators.baskets import eligible_baskets
from covisit.operators.interactions import parse_log_lines, rejected_log_lines
from covisit.operators.neighbors import neighbor_lists, serving_records
from covisit.operators.pairs import basket_pairs, count_pairs, sum_pairs
from covisit.plans.related import pair_totals, related_items, related_records
from tests.helpers import SEP, interactions, log_lines, rows


def test_log_line_field_counting(spark):
    lines = [
        f"u1{SEP}A{SEP}x",
        f"u1{SEP}A",
        f"u1{SEP}A{SEP}",
        f"u1{SEP}A{SEP}x{SEP}",
        f"u1{SEP}A{SEP}x{SEP}y",
        f"{SEP}A{SEP}x",
        f"u1{SEP}{SEP}x",
        "",
        f"u1{SEP} A{SEP}x",
        f"u1{SEP}\\N{SEP}\\N",
        "junk without separator",
    ]
    df = log_lines(spark, [("20240101", line) for line in lines])
    got = rows(parse_log_lines(df).select("user_id", "item_id"))
    assert got == sorted([("u1", "A"), ("u1", "A"), ("", "A"), ("u1", ""), ("u1", " A"), ("u1", "\\N")], key=repr)
    rejected = {r.line: r.fields for r in rejected_log_lines(df).collect()}
    assert rejected == {
        f"u1{SEP}A": 2,
        f"u1{SEP}A{SEP}": 2,
        f"u1{SEP}A{SEP}x{SEP}y": 4,
        "": 0,
        "junk without separator": 1,
    }


def test_pairs_in_string_order(spark):
    baskets = spark.createDataFrame([("u", ["10", "9", "B", "a"])], "user_id string, items array<string>")
    sorted_baskets = baskets.select("user_id", F.sort_array("items").alias("items"))
    got = rows(basket_pairs(sorted_baskets).select("item_a", "item_b"))
    assert got == sorted([("10", "9"), ("10", "B"), ("10", "a"), ("9", "B"), ("9", "a"), ("B", "a")], key=repr)


def _x3(spark, extra=()):
    data = [("u1", i) for i in "ABCA"] + [("u2", i) for i in "ABC"] + [("u3", i) for i in "ABCD"]
    data += [("u4", i) for i in "AB"] + [("u5", i) for i in "AA"] + [("u6", i) for i in "CD"] + list(extra)
    return interactions(spark, data)


def test_end_to_end_records(spark):
    totals = rows(pair_totals(_x3(spark)))
    assert totals == sorted(
        [("A", "B", 4), ("A", "C", 3), ("A", "D", 1), ("B", "C", 3), ("B", "D", 1), ("C", "D", 2)], key=repr
    )
    records = rows(related_records(_x3(spark)))
    assert records == [("delivrela_A", "B:4,C:3"), ("delivrela_B", "A:4,C:3"), ("delivrela_C", "A:3,B:3")]


def test_null_users_and_items_change_nothing(spark):
    extra = [(None, "A"), (None, "B"), (None, "C"), ("u1", None), ("u9", None)]
    assert rows(related_records(_x3(spark, extra))) == rows(related_records(_x3(spark)))


def test_delimiter_in_id_fails_serving(spark):
    data = [("u1", "A:1"), ("u1", "B"), ("u2", "A:1"), ("u2", "B"), ("u3", "A:1"), ("u3", "B")]
    ranked = related_items(interactions(spark, data))
    assert len(rows(ranked)) == 2
    with pytest.raises(Exception, match="not servable"):
        serving_records(neighbor_lists(ranked)).collect()


def test_basket_limits(spark):
    data = [("a", "0")]
    data += [("b", str(i)) for i in range(2)]
    data += [("c", str(i)) for i in range(99)]
    data += [("d", str(i)) for i in range(100)]
    data += [("e", str(i % 99)) for i in range(150)]
    df = interactions(spark, data)
    sizes = {r.user_id: len(r.items) for r in eligible_baskets(df, 2, 99).collect()}
    assert sizes == {"b": 2, "c": 99, "e": 99}
    events = basket_pairs(eligible_baskets(df, 2, 99))
    assert events.count() == 1 + 4851 + 4851
    assert rows(related_records(df)) == [("delivrela_0", "1:3"), ("delivrela_1", "0:3")]


def test_top_k_cuts_ties_by_id(spark):
    data = []
    for n in range(101):
        item = f"n{n:03d}"
        for u in range(3):
            user = f"{item}-u{u}"
            data += [(user, item), (user, "H")]
    ranked = related_items(interactions(spark, data))
    assert ranked.count() == 201
    records = dict(rows(related_records(interactions(spark, data))))
    assert len(records) == 102
    assert records["delivrela_H"].endswith("n098:3,n099:3")
    assert "n100" not in records["delivrela_H"]
    assert records["delivrela_n100"] == "H:3"


def test_top_k_is_prefix_of_larger_k(spark):
    data = []
    for n in range(30):
        for u in range(n % 5 + 3):
            data += [(f"{n}-{u}", f"i{n}"), (f"{n}-{u}", "hub"), (f"{n}-{u}", f"j{n % 7}")]
    df = interactions(spark, data)
    small = set(rows(related_items(df, k=5)))
    large = set(rows(related_items(df, k=6)))
    assert small <= large
    assert all(r[3] <= 5 for r in small)


def test_counting_merges_disjoint_users(spark):
    left = _x3(spark)
    right = interactions(spark, [("v1", "A"), ("v1", "B"), ("v2", "A"), ("v2", "C")])
    merged = rows(sum_pairs(pair_totals(left).union(pair_totals(right)), "score"))
    assert merged == rows(pair_totals(left.union(right)))
    assert count_pairs(basket_pairs(eligible_baskets(left, 2, 99))).count() == 6


def test_hash_collision_fails_instead_of_merging(spark):
    from covisit.operators.baskets import distinct_interactions, eligible_interactions
    from covisit.operators.encoded import hashed_pair_totals

    seen = distinct_interactions(_x3(spark))
    ui = eligible_interactions(seen, 2, 99)
    assert rows(hashed_pair_totals(ui, seen, 3)) == [("A", "B", 4), ("A", "C", 3), ("B", "C", 3)]
    # Every one-letter id gets the same hash, so counts would merge.
    with pytest.raises(Exception, match="collision"):
        hashed_pair_totals(ui, seen, 1, item_hash=F.length).collect()


def test_crawler_rows_are_cut_before_the_shuffle_by_user(spark):
    from covisit.operators.baskets import eligible_interactions

    ui = spark.createDataFrame([("u", "i")], "user_id string, item_id string")
    plan = eligible_interactions(ui, 2, 99)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange hashpartitioning(user_id") :]


def test_text_after_a_json_value_is_ignored(spark, scratch):
    from covisit.jobs.shared import related_prop_keys_by_user

    props = ['{"k": "a"}', '{"k": "b"}', '{"k": "c"} x', '{"k": "d"}, {}', None]
    spark.createDataFrame([(u, p) for u in range(3) for p in props], "user_id long, props string").write.parquet(f"{scratch}/events.parquet")
    assert {r.item_id for r in related_prop_keys_by_user(spark, scratch).collect()} == {"a", "b"}
