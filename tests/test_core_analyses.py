"""The core analyses equal independent pandas computations over the same files."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from bazaar.plans import jobs
from tests.pandas_tables import read_all


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def live(folder):
    """Lines of live orders with their gross value, once per row of the order."""
    t = read_all(folder)
    o = t["shop_orders"]
    o = o[o["order_status"].notna() & ~o["order_status"].isin(["canceled", "unavailable"])]
    lines = t["order_items"].merge(o, on="order_id")
    return lines.assign(gross=lines["price"] + lines["freight_value"])


def test_top_sales_months(spark, folder, live):
    sums = live.dropna(subset=["gross"]).groupby(live["order_purchase_timestamp"].dt.month_name())["gross"].sum()
    got = [tuple(r) for r in jobs.top_sales_months(spark, folder).collect()]
    best = sorted(sums, reverse=True)[:3]
    assert [sums[name.strip()] for name, *_ in got] == best
    assert len(got) == 3


def test_top_revenue_categories(spark, folder, live):
    products = read_all(folder)["products"][["product_id", "product_category_name"]]
    sums = live.dropna(subset=["gross"]).merge(products, on="product_id").groupby("product_category_name", dropna=False)["gross"].sum()
    got = jobs.top_revenue_categories(spark, folder).toPandas()
    whole = [s.quantize(Decimal(1), ROUND_HALF_UP) for s in sorted(sums, reverse=True)[:5]]
    assert got["total_revenue"].tolist() == whole


def test_category_price_spread(spark, folder):
    t = read_all(folder)
    prices = t["order_items"].merge(t["products"], on="product_id").dropna(subset=["price"]).groupby("product_category_name")["price"]
    spread = prices.max() - prices.min()
    got = jobs.category_price_spread(spark, folder)
    assert got.count() == int((spread > 500).sum())


def test_repeat_customers(spark, folder):
    t = read_all(folder)
    rows = t["shop_orders"].groupby("customer_id").size().rename("total_orders")
    wanted = t["customers"].merge(rows[rows > 1], left_on="customer_id", right_index=True)["total_orders"]
    got = [r.total_orders for r in jobs.repeat_customers(spark, folder).collect()]
    assert got == sorted(wanted, reverse=True)
