"""Small helpers shared by the tests."""

import datetime as dt
import decimal


SEP = "\u0001"


def norm(value):
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck(sql, tables_dir, tables=("page_views", "view_lines", "pair_lines", "served_lists", "store_snapshot", "lineitem", "orders", "events", "stage_pair_lines")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return sorted((norm(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)


def interactions(spark, pairs):
    """(user, item) tuples as an interactions DataFrame."""
    return spark.createDataFrame(pairs, "user_id string, item_id string")


def log_lines(spark, day_lines):
    """(log_day, line) tuples as a log table."""
    return spark.createDataFrame(day_lines, "log_day string, line string")


def ts(text):
    return dt.datetime.fromisoformat(text)
