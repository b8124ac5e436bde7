"""Payments matched to order lines as streams: equal to a batch join, resumed, and forgetful."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from bazaar.sources.schema import ORDER_ITEMS, PAYMENTS, SHOP_ORDERS
from bazaar.sources.tables import load_tables
from bazaar.streaming.matches import streaming_payment_line_match

START = datetime(2018, 1, 1, 12)


def test_streamed_matches_equal_a_batch_join(spark, sf0001):
    t = load_tables(spark, sf0001)
    bought = {}
    for r in t.shop_orders.filter("order_purchase_timestamp is not null").collect():
        bought[r.order_id] = max(r.order_purchase_timestamp, bought.get(r.order_id, r.order_purchase_timestamp))
    lines = {}
    for r in t.order_items.collect():
        lines.setdefault(r.order_id, []).append(r)
    expected = Counter(
        (p.order_id, p.payment_sequential, x.order_item_id, x.product_id)
        for p in t.payments.collect()
        for x in lines.get(p.order_id, [])
        if p.order_id in bought and timedelta(0) <= x.shipping_limit_date - bought[p.order_id] <= timedelta(days=30)
    )
    got = streaming_payment_line_match(spark, sf0001)
    assert Counter((r.order_id, r.payment_sequential, r.order_item_id, r.product_id) for r in got.collect()) == expected


def test_matches_resume_and_old_orders_are_forgotten(spark):
    source, folder = (tempfile.mkdtemp(prefix="match-", dir="/tmp") for _ in range(2))
    times = {"a": START, "b": START + timedelta(days=1), "late": START, "new": START + timedelta(days=200)}

    def arrive(name: str, schema, number: int, rows: list) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{name}-{number}.parquet")

    def line(order: str, number: int = 1) -> tuple:
        return (order, number, "p", "s", times[order] + timedelta(days=3), Decimal("5.00"), Decimal("1.00"))

    def payment(order: str) -> tuple:
        return (order, 1, "voucher", 1, Decimal("6.00"))

    spark.createDataFrame([(o, "c", "shipped", at, None, None, None, None) for o, at in times.items()], SHOP_ORDERS).write.parquet(f"{source}/shop_orders.parquet")
    arrive("payments", PAYMENTS, 1, [payment("a"), payment("b"), payment("late")])
    arrive("order_items", ORDER_ITEMS, 1, [line("a")])
    assert {r.order_id for r in streaming_payment_line_match(spark, source, folder).collect()} == {"a"}

    arrive("order_items", ORDER_ITEMS, 2, [line("b"), line("b", 2), line("new")])
    arrive("payments", PAYMENTS, 2, [payment("new")])
    found = streaming_payment_line_match(spark, source, folder)
    assert sorted((r.order_id, r.order_item_id) for r in found.collect()) == [("a", 1), ("b", 1), ("b", 2), ("new", 1)]

    arrive("order_items", ORDER_ITEMS, 3, [line("late")])
    assert streaming_payment_line_match(spark, source, folder).count() == 4
