"""Day, hour and age operators."""

import datetime as dt

import pytest

from covisit.functions.time import age_window, day_name, day_of, parse_hour
from covisit.jobs import windows
from covisit.operators.timeslice import day_slice, hour_slice, with_age
from tests.helpers import ts


@pytest.fixture
def events(spark):
    times = [
        "2023-12-31 00:00:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-02-29 12:00:00",
        "2024-01-01 10:59:00",
        "2024-01-01 10:00:00.9",
        "2024-01-01 11:30:00",
        "2024-02-29 23:10:00",
        "2024-02-29 22:00:00",
        "2023-12-31 22:30:00",
    ]
    return spark.createDataFrame([(i, ts(t)) for i, t in enumerate(times)], "event_id bigint, ts timestamp_ntz")


def test_day_arithmetic():
    assert day_name(day_of("2024-01-01", 1)) == "20231231"
    assert day_name(day_of("2025-03-01", 1)) == "20250228"
    assert day_of("2024-03-01", 1) == dt.date(2024, 2, 29)


def test_day_slice(spark, events):
    got = {r.event_id: r.day_key for r in day_slice(events, "ts", "2024-01-01", 1).collect()}
    assert got == {0: "20231231", 1: "20231231", 9: "20231231"}
    leap = day_slice(events, "ts", "2024-03-01", 1, "yyyy/MM/dd").collect()
    assert {r.day_key for r in leap} == {"2024/02/29"}
    assert len(leap) == 3


def test_hour_slice(spark, events):
    got = hour_slice(events, "ts", "2024030100", 1).collect()
    assert [(r.event_id, r.hour_key, r.hour_of_day) for r in got] == [(7, "2024022923", 23)]
    back = hour_slice(events, "ts", "2024010101", 3).collect()
    assert [(r.event_id, r.hour_key, r.hour_of_day) for r in back] == [(9, "2023123122", 22)]
    with pytest.raises(ValueError):
        parse_hour("2024023000")
    with pytest.raises(ValueError):
        hour_slice(events, "ts", "2024023000", 1)


def test_age_hours(spark):
    cases = [
        ("2024-01-01 10:59:00", "2024-01-01 11:01:00", 0),
        ("2024-01-01 10:00:00.9", "2024-01-01 11:00:00", 1),
        ("2024-01-01 11:30:00", "2024-01-01 10:00:00", -1),
        ("2024-01-01 09:00:00", "2024-01-01 10:00:00", 1),
        ("2023-12-31 10:00:00", "2024-01-01 10:00:00", 24),
    ]
    for t, as_of, want in cases:
        df = spark.createDataFrame([(ts(t),)], "ts timestamp_ntz")
        assert with_age(df, "ts", as_of).first().age_hours == want, (t, as_of)


def test_age_window_is_exact(spark):
    as_of = "2025-03-16 00:00:00"
    base = ts(as_of)
    stamps = [base + dt.timedelta(seconds=s, microseconds=m) for s in range(-30 * 3600, 3 * 3600, 599) for m in (0, 999999)]
    df = spark.createDataFrame([(t,) for t in stamps], "ts timestamp_ntz")
    everything = {r.ts: r.age_hours for r in with_age(df, "ts", as_of).collect()}
    kept = {r.ts for r in with_age(df, "ts", as_of, 0, 24).collect()}
    assert kept == {t for t, a in everything.items() if 0 <= a <= 24}
    start, end = age_window(as_of, 0, 24)
    assert all(start <= t < end for t in kept)


def test_views_after_the_reference_time_are_ignored(spark, scratch):
    def view(cookie, job, when):
        return (cookie, job, dt.datetime.fromisoformat(when))

    rows_ = [view(f"c{i}", job, "2025-03-15 10:00:00") for i in range(3) for job in "ab"]
    rows_ += [view(f"c{i}", "late", "2025-03-16 00:30:00") for i in range(3)]
    rows_ += [view(f"c{i}", "old", "2025-03-14 22:59:00") for i in range(3)]
    rows_ += [view(f"c{i}", "edge", when) for i, when in enumerate(["2025-03-16 00:00:00", "2025-03-14 23:00:01", "2025-03-15 00:00:00"])]
    spark.createDataFrame(rows_, "cookie_id string, job_id string, view_ts timestamp_ntz").write.parquet(f"{scratch}/page_views.parquet")
    got = windows.related_jobs_last_24_hours(spark, scratch, "2025-03-16 00:00:00", 24)
    assert {(r.item_id, r.neighbor_id, r.score) for r in got.collect()} == {(a, b, 3) for a in ("a", "b", "edge") for b in ("a", "b", "edge") if a != b}
