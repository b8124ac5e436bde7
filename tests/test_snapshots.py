"""Merging order snapshots keeps the most advanced row per order, in any order of batches."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime
from itertools import permutations

from bazaar.operators.snapshots import merge_into, merge_order_snapshots
from bazaar.sources.schema import SHOP_ORDERS

T0 = datetime(2018, 1, 1, 10)
T1 = datetime(2018, 1, 2, 10)
T2 = datetime(2018, 1, 5, 10)
EST = datetime(2018, 1, 20)


def orders(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS)


def test_most_advanced_snapshot_wins_within_a_batch(spark):
    batch = orders(
        spark,
        [
            ("a", "c1", "processing", T0, T1, None, None, EST),
            ("a", "c1", "delivered", T0, T1, T2, T2, EST),
            ("a", "c1", "delivered", T0, T1, T2, T2, EST),
            ("b", "c2", "shipped", T0, T1, T2, None, EST),
            (None, "c3", "created", T0, None, None, None, EST),
        ],
    )
    got = {r.order_id: r.order_status for r in merge_order_snapshots(None, batch).collect()}
    assert got == {"a": "delivered", "b": "shipped"}


def test_new_batch_replaces_current_rows(spark):
    table = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    merge_into(spark, table, orders(spark, [("a", "c1", "shipped", T0, T1, T2, None, EST)]))
    second = merge_into(
        spark,
        table,
        orders(
            spark,
            [
                ("a", "c1", "delivered", T0, T1, T2, T2, EST),
                ("b", "c2", "created", T0, None, None, None, EST),
            ],
        ),
    )
    got = {r.order_id: (r.order_status, r.order_delivered_customer_date) for r in second.collect()}
    assert got == {"a": ("delivered", T2), "b": ("created", None)}
    third = merge_into(spark, table, orders(spark, [("c", "c3", "approved", T0, T1, None, None, EST)]))
    assert sorted(r.order_id for r in third.collect()) == ["a", "b", "c"]


def test_any_order_of_batches_gives_the_same_table(spark):
    batches = [
        [("a", "c1", "delivered", T0, T1, T2, T2, EST), ("b", "c2", "shipped", T0, T1, T2, None, EST)],
        [("a", "c1", "processing", T0, T1, None, None, EST), ("b", "c2", "canceled", T0, T1, T2, None, EST)],
        [("a", "c1", "Delivered", T0, T1, T2, T2, EST), ("b", "c2", "approved", T0, T1, None, None, EST)],
    ]
    for order in permutations(batches):
        merged = None
        for rows in order:
            merged = merge_order_snapshots(merged, orders(spark, rows))
        got = {r.order_id: (r.order_status, r.order_delivered_customer_date) for r in merged.collect()}
        assert got == {"a": ("delivered", T2), "b": ("canceled", None)}


def test_uncommitted_version_is_ignored(spark):
    table = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    merge_into(spark, table, orders(spark, [("a", "c1", "shipped", T0, T1, T2, None, EST)]))
    first, second = (f"{table}/version={n:010d}" for n in (1, 2))
    shutil.copytree(first, second, ignore=shutil.ignore_patterns("*_SUCCESS*"))
    stopped = os.listdir(second)
    merged = merge_into(spark, table, orders(spark, [("b", "c2", "created", T0, None, None, None, EST)]))
    assert sorted(r.order_id for r in merged.collect()) == ["a", "b"]
    assert set(stopped) < set(os.listdir(second))


def test_full_table_gives_one_row_per_order(spark, sf001):
    from bazaar.plans import jobs
    from bazaar.sources.tables import load_tables

    merged = jobs.merge_order_snapshots(spark, sf001)
    updates = spark.read.parquet(f"{sf001}/order_updates.parquet").select("order_id")
    ids = load_tables(spark, sf001).shop_orders.select("order_id").union(updates).distinct().count()
    assert merged.count() == ids == merged.select("order_id").distinct().count()
