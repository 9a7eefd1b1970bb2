"""The daily refresh over real text folders: reruns, empty days, missing days, the store."""


import pytest
from pyspark.sql import functions as F
from covisit.sources.logs import LogFolders, MissingInputDay
from tests.helpers import SEP, rows


def _write_log_day(spark, root, day, pairs):
    lines = [(f"{u}{SEP}{i}{SEP}x",) for u, i in pairs]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("overwrite").text(f"{root}/{day}")


def _x3():
    return [("u1", i) for i in "ABCA"] + [("u2", i) for i in "ABC"] + [("u3", i) for i in "ABCD"] + [
        ("u4", i) for i in "AB"
    ] + [("u5", i) for i in "AA"] + [("u6", i) for i in "CD"]


def _x5():
    out = []
    for n in range(101):
        for u in range(3):
            out += [(f"n{n:03d}-{u}", f"n{n:03d}"), (f"n{n:03d}-{u}", "H")]
    return out


X3_RECORDS = [("delivrela_A", "B:4,C:3"), ("delivrela_B", "A:4,C:3"), ("delivrela_C", "A:3,B:3")]


def test_read_all_log_folders_labels_days(spark, scratch):
    _write_log_day(spark, f"{scratch}/in", "20240101", [("a", "1")])
    _write_log_day(spark, f"{scratch}/in", "20240102", [("b", "2"), ("c", "3")])
    got = rows(LogFolders(spark, f"{scratch}/in").read_all().groupBy("log_day").count())
    assert got == [("20240101", 1), ("20240102", 2)]


class _UnreachableStore:
    def __call__(self):
        raise ConnectionError("store unreachable")


def test_missing_day_in_a_log_table_raises(spark):
    from covisit.sources.logs import LogTable, read_day

    table = LogTable(spark.createDataFrame([("20250316", "a"), ("20250318", "b")], "log_day string, line string"))
    assert [r.line for r in read_day(table, "2025-03-18", 2).collect()] == ["a"]
    with pytest.raises(MissingInputDay):
        read_day(table, "2025-03-18", 1)


def test_store_merge_is_idempotent(spark):
    import datetime as dt

    from covisit.operators.store import keys_left_to_expire, merge_publish

    at = "2025-04-01 06:00:00"
    t0 = dt.datetime(2025, 3, 31, 22, 0, 0)
    snapshot = spark.createDataFrame(
        [
            ("delivrela_a", "x:3", t0, 36000),
            ("delivrela_old", "y:3", t0, 36000),
            ("delivrela_gone", "z:3", dt.datetime(2025, 3, 30), 36000),
            ("sess_1", "s", t0, None),
        ],
        "store_key string, store_value string, set_at timestamp_ntz, ttl_seconds int",
    )
    records = spark.createDataFrame([("delivrela_a", "b:4"), ("delivrela_new", "c:5")], "key string, value string")
    once = merge_publish(snapshot, records, at)
    twice = merge_publish(once, records, at)
    assert rows(once) == rows(twice)
    assert {r.store_key for r in once.collect()} == {"delivrela_a", "delivrela_new", "delivrela_old", "sess_1"}
    left = rows(keys_left_to_expire(snapshot, records, at))
    assert left == [("delivrela_old", dt.datetime(2025, 4, 1, 8, 0, 0))]


def test_applying_writes_at_once_equals_publishing_in_turn(spark):
    import datetime as dt

    from covisit.operators.store import apply_writes, merge_publish

    t0 = dt.datetime(2025, 3, 30, 0, 0, 0)
    snapshot = spark.createDataFrame(
        [("delivrela_a", "x:3", t0, 36000), ("keep", "k", t0, None), ("delivrela_b", "y:3", t0, 200000)],
        "store_key string, store_value string, set_at timestamp_ntz, ttl_seconds int",
    )
    day1 = spark.createDataFrame([("delivrela_a", "b:4"), ("delivrela_c", "a:4")], "key string, value string")
    day2 = spark.createDataFrame([("delivrela_a", "c:5")], "key string, value string")
    t1, t2 = dt.datetime(2025, 3, 31, 1, 0, 0), dt.datetime(2025, 3, 31, 20, 0, 0)
    in_turn = merge_publish(merge_publish(snapshot, day1, t1), day2, t2)

    def timed(df, t):
        return df.select(
            F.col("key").alias("store_key"),
            F.col("value").alias("store_value"),
            F.lit(t).cast("timestamp_ntz").alias("set_at"),
            F.lit(36000).alias("ttl_seconds"),
        )

    at_once = apply_writes(snapshot, timed(day1, t1).unionByName(timed(day2, t2)), t2)
    assert rows(at_once) == rows(in_turn)


def test_every_text_folder_is_refreshed_also_empty_ones(spark, scratch):
    from covisit.jobs.logs import refresh_text_log_folders

    _write_log_day(spark, scratch, "20240115", _x3())
    _write_log_day(spark, scratch, "20240116", [("u1", "a"), ("u1", "b")])
    spark.createDataFrame([], "value string").write.text(f"{scratch}/20240117")
    got = rows(refresh_text_log_folders(spark, scratch))
    assert got == sorted([("20240115", *r) for r in X3_RECORDS] + [("20240116", "", ""), ("20240117", "", "")], key=repr)


def test_store_paths_are_resolved_as_spark_does(spark):
    from covisit.sources.paths import qualified

    assert qualified(spark, "/shared/store") == "file:///shared/store"
    assert qualified(spark, "file:///shared/store") == "file:///shared/store"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://cluster")
    conf.set("fs.viewfs.mounttable.cluster.link./shared", "file:///tmp")
    try:
        assert qualified(spark, "/shared/store") == "viewfs://cluster/shared/store"
    finally:
        conf.set("fs.defaultFS", before)


def test_publishes_replace_snapshot_entries_set_later(spark):
    import datetime as dt

    from covisit.operators.store import apply_writes

    def entries(*rows_):
        return spark.createDataFrame(rows_, "store_key string, store_value string, set_at timestamp_ntz, ttl_seconds int")

    snapshot = entries(("a", "old", dt.datetime(2025, 4, 1, 5), 36000), ("b", "kept", dt.datetime(2025, 4, 1, 5), 36000))
    writes = entries(("a", "1", dt.datetime(2025, 3, 31), 36000), ("a", "2", dt.datetime(2025, 4, 1), 36000))
    assert {r.store_key: r.store_value for r in apply_writes(snapshot, writes, "2025-04-01 06:00:00").collect()} == {"a": "2", "b": "kept"}
