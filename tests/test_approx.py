"""Approximate queries stay inside their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bazaar.plans import jobs
from tests.pandas_tables import live, read_all


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    from tests.conftest import data_root

    folder = f"{data_root()}/{request.param}"
    return folder, read_all(folder)


def _rel_ok(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def test_distinct_customers_by_month(spark, case):
    folder, t = case
    o = t["shop_orders"].dropna(subset=["customer_id", "order_purchase_timestamp"])
    month = o["order_purchase_timestamp"].dt.to_period("M").dt.to_timestamp()
    exact = o.groupby(month)["customer_id"].nunique()
    got = {r.sale_month: r.customers_estimate for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    assert len(got) == len(exact)
    for m, n in exact.items():
        assert _rel_ok(got[m.to_pydatetime()], n)


def test_distinct_buyers_by_category(spark, case):
    folder, t = case
    o = live(t["shop_orders"]).dropna(subset=["customer_id"])[["order_id", "customer_id"]]
    j = t["order_items"][["order_id", "product_id"]].merge(o, on="order_id").merge(
        t["products"][["product_id", "product_category_name"]], on="product_id"
    )
    exact = j.groupby("product_category_name", dropna=False)["customer_id"].nunique()
    got = {r.product_category_name: r.buyers_estimate for r in jobs.approx_distinct_buyers_by_category(spark, folder).collect()}
    assert len(got) == len(exact)
    for k, n in exact.items():
        key = None if isinstance(k, float) and math.isnan(k) else k
        if n < 100:
            assert got[key] == n
        else:
            assert _rel_ok(got[key], n)


def test_order_share_by_payment_type(spark, case):
    folder, t = case
    p = t["payments"]
    p = p[p["payment_type"].notna() & (p["payment_type"] != "not_defined")]
    p = p[p["order_id"].isin(set(t["shop_orders"]["order_id"]))]
    d = p["order_id"].nunique()
    exact = p.groupby("payment_type")["order_id"].nunique() * 100.0 / d
    got = {r.payment_type: r.percentage_orders for r in jobs.approx_order_share_by_payment_type(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for k, share in exact.items():
        if share >= 1:
            assert _rel_ok(got[k], share)
        else:
            assert abs(got[k] - share) <= 0.1


def _rank_bounds_ok(values: np.ndarray, picked: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
    return lo <= picked <= hi


def test_order_value_quantiles(spark, case):
    folder, t = case
    i = t["order_items"].copy()
    i["g"] = (i["price"] + i["freight_value"]).astype(float)
    v = i.groupby("order_id")["g"].sum(min_count=1).dropna()
    v = v[v.index.isin(set(live(t["shop_orders"])["order_id"]))]
    got = {r.quantile: r.order_value for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, picked in got.items():
        assert _rank_bounds_ok(v.to_numpy(), picked, q)


def test_category_price_quantiles(spark, case):
    folder, t = case
    j = t["order_items"].dropna(subset=["price"]).merge(
        t["products"][["product_id", "product_category_name"]], on="product_id"
    )
    got = {r.product_category_name: (r.median_price, r.p90_price) for r in jobs.approx_category_price_quantiles(spark, folder).collect()}
    sentinel = "\u0000missing"
    j["key"] = j["product_category_name"].fillna(sentinel)
    groups = {k: g for k, g in j.groupby("key")}
    assert len(got) == len(groups)
    for k, g in groups.items():
        key = None if k == sentinel else k
        prices = np.sort(g["price"].astype(float).to_numpy())
        for q, picked in zip((0.5, 0.9), got[key]):
            if len(prices) <= 100:
                exact = prices[math.ceil(q * len(prices) - 1e-9) - 1]
                assert picked == exact, (key, q, picked, exact)
            else:
                assert _rank_bounds_ok(prices, picked, q)


def test_top_products(spark, case):
    folder, t = case
    o = live(t["shop_orders"])[["order_id"]]
    j = t["order_items"].dropna(subset=["product_id"]).merge(o, on="order_id")
    units = j.groupby("product_id").size()
    n = units.sum()
    got = {r.product_id: r.units_estimate for r in jobs.approx_top_products(spark, folder).collect()}
    for pid, u in units.items():
        if u >= 0.01 * n:
            assert pid in got
        if u < 0.005 * n:
            assert pid not in got
        if pid in got:
            assert u <= got[pid] <= u + 0.001 * n
