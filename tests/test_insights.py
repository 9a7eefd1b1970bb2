"""Moves, similarity, coverage, backtests and learned suggestions on hand-written rows."""

import datetime as dt
import os

import pytest
from covisit.operators.sequence import next_items
from covisit.plans.backtest import lists_by_setting, threshold_backtest
from covisit.plans.similar import similar_items
from tests.helpers import interactions, rows, ts

VIEWS = "user_id string, item_id string, view_id bigint, view_ts timestamp_ntz"


def timed(spark, views):
    """(user, item, time) tuples as views numbered in order."""
    return spark.createDataFrame([(u, i, n, ts(f"2025-03-01 {t}") if len(t) < 9 else ts(t)) for n, (u, i, t) in enumerate(views)], VIEWS)


def test_moves_follow_the_order_of_viewing(spark):
    views = [("u", "a", "05:45:00"), ("u", "b", "06:15:00"), ("u", "c", "06:45:01"), ("u", "a", "06:50:00"), ("u", "b", "06:50:00")]
    views += [("v", "a", "2025-03-01 23:59:59"), ("v", "b", "2025-03-02 00:00:00"), ("v", "b", "2025-03-02 00:01:00"), ("v", "a", "2025-03-02 00:02:00")]
    views += [("w", "a", "10:00:00"), ("w", "a", "10:01:00"), (None, "a", "10:00:00"), ("w", None, "10:00:30")]
    views += [("busy", i, f"10:00:0{n}") for n, i in enumerate("abcd")]
    views = timed(spark, views)
    found = next_items(views.unionAll(views), max_items=3, min_support=1)
    # u: a to b twice, once across the six-hour block; b to c is a second too late.
    assert rows(found) == [("a", "b", 2, 1), ("b", "a", 1, 1), ("c", "a", 1, 1)]
    assert next_items(views.limit(0)).count() == 0


def test_similarity_is_the_share_of_common_users(spark):
    seen = [(u, "hot") for u in "123456"] + [(u, "x") for u in "12"] + [(u, "y") for u in "12"] + [(u, "z") for u in "3456"] + [("7", "x"), (None, "x")]
    got = rows(similar_items(interactions(spark, seen + seen), min_support=2, k=2))
    # User 7 has one item only and counts nowhere.
    want = [("hot", "z", 4, 4 / 6, 1), ("hot", "x", 2, 2 / 6, 2), ("x", "y", 2, 1, 1), ("x", "hot", 2, 2 / 6, 2)]
    want += [("y", "x", 2, 1, 1), ("y", "hot", 2, 2 / 6, 2), ("z", "hot", 4, 4 / 6, 1)]
    assert got == sorted(want, key=repr)


def test_backtest_of_limits(spark):
    past = [(u, i) for u in "12" for i in "ab"] + [(u, i) for u in "34" for i in "abc"] + [("5", "c"), ("5", "d")]
    later = [("d1", "1", "a"), ("d1", "1", "b"), ("d1", "2", "a"), ("d1", "2", "q"), ("d2", "3", "a"), ("d2", "4", "b"), ("d2", "4", "c")]
    later = spark.createDataFrame(later, "day string, user_id string, item_id string")
    got = rows(threshold_backtest(interactions(spark, past), later, "day", [2, 3], [2, 3, 9], rows_per_task=1))
    want = [(2, 2, 2, 2, 6, 4, 2), (2, 3, 0, 0, 6, 0, 0), (2, 9, 0, 0, 6, 0, 0)]
    want += [(3, 2, 3, 6, 6, 5, 4), (3, 3, 2, 2, 6, 4, 2), (3, 9, 0, 0, 6, 0, 0)]
    assert got == want
    none = rows(threshold_backtest(interactions(spark, past).limit(0), later.limit(0), "day", [2], [2, 3]))
    assert none == [(2, 2, 0, 0, 0, 0, 0), (2, 3, 0, 0, 0, 0, 0)]


def test_backtest_counts_pairs_in_more_tasks_if_there_are_more(spark):
    seen = [(u, i) for u in "123" for i in "abc"] + [("1", "a"), ("2", None), (None, "a"), (None, "d")]
    found = lists_by_setting(interactions(spark, seen), [2, 3], [2, 4], pairs_per_task=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(dealt) == 2 and all(", 3), REPARTITION_BY_NUM" in line for line in dealt)
    # The first exchange has lists of partners: no pair is sent by itself.
    assert not any("item_b#" in line for line in dealt)
    assert rows(found) == [(3, "a", ("b", "c"), ()), (3, "b", ("a", "c"), ()), (3, "c", ("a", "b"), ())]
