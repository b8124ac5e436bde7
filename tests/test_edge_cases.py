"""Hand-derived answers on small inputs: boundaries, ties, null money and orphans.

Orders are live, dates in 2018 and freight zero unless a case says otherwise.
"""

from __future__ import annotations

import shutil
import tempfile
from datetime import datetime
from decimal import Decimal as D

from bazaar.operators import  products, quality
from bazaar.plans import jobs
from bazaar.sources.tables import frames_to_tables

JAN = datetime(2018, 1, 10, 12)
FEB = datetime(2018, 2, 10, 12)
MAR = datetime(2018, 3, 10, 12)
APR = datetime(2018, 4, 10, 12)
EST = datetime(2018, 12, 31)


def order(oid, cust="c", status="delivered", ts=JAN):
    return (oid, cust, status, ts, None, None, None, EST)


def item(oid, price, product="p", freight=D("0"), n=1, seller="s"):
    return (oid, n, product, seller, ts_ship(), None if price is None else D(str(price)), freight)


def ts_ship():
    return datetime(2018, 1, 15)


def pay(oid, ptype, value=D("1"), seq=1):
    return (oid, seq, ptype, 1, None if value is None else D(str(value)))


def product(pid, category):
    return (pid, category, None, None, None, None, None, None, None)


def test_products_in_price_band(spark):
    t = frames_to_tables(
        spark,
        {
            "products": [product(p, "SMART_tv") for p in ("P1", "P2", "P3", "P4")],
            "order_items": [
                item("o1", 450, "P1"), item("o2", 600, "P1"), item("o3", 100, "P2"),
                item("o4", 500, "P3"), item("o5", "99.99", "P4"),
            ],
        },
    )
    got = [tuple(r) for r in products.products_in_price_band(t).collect()]
    assert got == [("P3", D("500.00")), ("P1", D("450.00")), ("P2", D("100.00"))]


def test_category_price_spread(spark):
    t = frames_to_tables(
        spark,
        {
            "products": [product("a", "A"), product("b", "B"), product("n", None)],
            "order_items": [
                item("1", 1, "a"), item("2", 501, "a"), item("3", 1, "b"),
                item("4", "501.01", "b"), item("5", 1, "n"), item("6", 900, "n"),
            ],
        },
    )
    assert [tuple(r) for r in products.category_price_spread(t).collect()] == [("B", D("500.01"))]


def test_incomplete_product_categories(spark):
    t = frames_to_tables(
        spark,
        {"products": [product("1", None), product("2", " x "), product("3", ""), product("4", " "),
                      product("5", "ab"), product("6", "\t")]},
    )
    got = [tuple(r) for r in quality.incomplete_product_categories(t).collect()]
    assert got == [("6", "\t"), ("2", " x "), ("1", None)]


def test_category_price_stats_null_group_and_exact_mean(spark):
    t = frames_to_tables(
        spark,
        {"products": [product("n", None)], "order_items": [item("1", "1.00", "n"), item("2", "1.01", "n")]},
    )
    assert [tuple(r) for r in products.category_price_stats(t).collect()] == [
        (None, D("1.00"), D("1.01"), D("1.01"))
    ]
    lines = [item(f"a{i}", "0.01", "z") for i in range(10_000)] + [item(f"b{i}", "0", "z") for i in range(10_001)]
    t = frames_to_tables(spark, {"products": [product("z", "Z")], "order_items": lines})
    assert products.category_price_stats(t).first().avg_price == D("0.00")


def test_top_revenue_categories_live_and_null_terms(spark):
    t = frames_to_tables(
        spark,
        {
            "products": [product("a", "A")],
            "shop_orders": [order("1"), order("2"), order("3", status="canceled"), order("4", status=None)],
            "order_items": [
                item("1", 10, "a", D("0.50")), item("2", 99, "a", None), item("3", 50, "a"), item("4", 50, "a"),
            ],
        },
    )
    assert [tuple(r) for r in products.top_revenue_categories(t).collect()] == [("A", D("11"))]


def test_above_average_products(spark):
    t = frames_to_tables(
        spark,
        {
            "shop_orders": [order("o")],
            "order_items": [item("o", 1, "p1"), item("o", 1, "p2"), item("o", 1, "p2")]
            + [item("o", 1, "p3")] * 3,
        },
    )
    assert [tuple(r) for r in products.above_average_products(t).collect()] == [("p3", 3)]


def test_jobs_open_only_the_tables_they_read(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="payments-only-", dir="/tmp")
    shutil.copy(f"{sf0001}/payments.parquet", f"{folder}/payments.parquet")
    got = jobs.avg_payment_by_type(spark, folder).collect()
    assert got == jobs.avg_payment_by_type(spark, sf0001).collect()
