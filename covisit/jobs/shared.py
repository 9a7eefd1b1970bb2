"""Related items over the order and event tables.

The same computation runs on any (owner, item) relation: customers and the
parts they bought, orders and their parts, suppliers and their parts, users
and the event types or property values they produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.time import in_range
from covisit.jobs.tables import read_table
from covisit.operators.interactions import interactions
from covisit.operators.neighbors import neighbor_lists, serving_records
from covisit.plans.related import related_items


def customer_part_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer, part) from line items joined to their orders; unmatched lines ignored."""
    lines = read_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_partkey"])
    orders = read_table(spark, tables_dir, "orders", ["o_orderkey", "o_custkey"])
    joined = lines.join(orders, lines.l_orderkey == orders.o_orderkey, "inner")
    return interactions(joined, "o_custkey", "l_partkey")


def related_parts_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who bought this part also bought: top 100 related parts per part."""
    return related_items(customer_part_interactions(spark, tables_dir))


def customer_part_serving_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving records (prefixed key, packed partner list) of the customer-part lists."""
    return serving_records(neighbor_lists(related_items(customer_part_interactions(spark, tables_dir))))


def related_parts_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts bought together in the same order."""
    lines = read_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_partkey"])
    return related_items(interactions(lines, "l_orderkey", "l_partkey"))


def related_parts_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts supplied by the same suppliers (broad suppliers are removed whole)."""
    lines = read_table(spark, tables_dir, "lineitem", ["l_suppkey", "l_partkey"])
    return related_items(interactions(lines, "l_suppkey", "l_partkey"))


def related_event_types_one_day(spark: SparkSession, tables_dir: str, day: str = "2024-01-15") -> DataFrame:
    """Event types done by the same users on one calendar day."""
    start = dt.date.fromisoformat(day)
    events = read_table(spark, tables_dir, "events", ["ts", "user_id", "event_type"])
    one_day = events.where(in_range("ts", start, start + dt.timedelta(days=1)))
    return related_items(interactions(one_day, "user_id", "event_type"))


def related_prop_keys_by_user(spark: SparkSession, tables_dir: str, key: str = "k") -> DataFrame:
    """Values of one top-level JSON property seen by the same users, over all events."""
    events = read_table(spark, tables_dir, "events", ["user_id", "props"])
    # As the only element of an array, text after the first value no longer parses.
    whole = F.json_array_length(F.concat(F.lit("["), "props", F.lit("]"))) == 1
    return related_items(interactions(events, "user_id", F.when(whole, F.get_json_object("props", f"$.{key}"))))
