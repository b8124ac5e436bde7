"""Products bought together equals a brute-force pair count, large baskets included."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import datetime

import pytest

from bazaar.operators.baskets import products_bought_together
from bazaar.plans import jobs
from bazaar.sources.tables import frames_to_tables


def brute(lines, min_orders):
    baskets = {}
    for order, product in lines:
        if product is not None:
            baskets.setdefault(order, set()).add(product)
    support = Counter(p for s in baskets.values() for p in s)
    pairs = Counter(pair for s in baskets.values() for pair in itertools.combinations(sorted(s), 2))
    total = len(baskets)
    return {
        (a, b): (n, support[a], support[b], n * total / (support[a] * support[b]))
        for (a, b), n in pairs.items()
        if n >= min_orders
    }


def make_lines(large_orders: int, seed: int, layout: str = "nested"):
    rng = random.Random(seed)
    products = [f"p{i:02d}" for i in range(12)]
    lines = []
    for o in range(60):
        for p in rng.sample(products, rng.randint(1, 4)):
            lines.append((f"o{o:03d}", p))
            if rng.random() < 0.2:
                lines.append((f"o{o:03d}", p))  # a repeated line adds nothing
    extra = [f"q{i:02d}" for i in range(40)]
    for o in range(large_orders):
        if layout == "nested":
            members = products[: 8 + o % 3]
        elif layout == "random":
            members = rng.sample(products + extra[:8], rng.randint(6, 16))
        else:
            members = extra[o * 6 % 40 : o * 6 % 40 + 6] + products[o % 2 :: 2]
        for p in members:
            lines.append((f"big{o}", p))
    lines.append(("o000", None))
    return lines


@pytest.mark.parametrize(
    "large_orders,layout",
    [(0, "nested"), (2, "nested"), (6, "nested"), (9, "random"), (14, "random"), (12, "split")],
)
def test_matches_brute_force(spark, large_orders, layout):
    lines = make_lines(large_orders, seed=large_orders, layout=layout)
    shipping = datetime(2018, 1, 1)
    rows = [(o, i, p, "s", shipping, None, None) for i, (o, p) in enumerate(lines)]
    t = frames_to_tables(spark, {"order_items": rows})
    min_orders = 5
    got = {
        (r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift)
        for r in products_bought_together(t, min_orders=min_orders, basket_limit=5).collect()
    }
    expected = brute(lines, min_orders)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][:3] == v[:3]
        assert got[k][3] == pytest.approx(v[3])


@pytest.mark.parametrize("basket_limit", [2, 100])
def test_lines_without_order_or_product(spark, basket_limit):
    orders = [(f"o{i}", p) for i in range(3) for p in ("a", "b", "b")]
    # Lines made up for the test: no order, no product, a product alone, a long basket of repeats.
    odd = [(None, "a"), (None, "a"), (None, "b"), ("o9", None), ("o8", "a"), *[("o7", "c")] * 5]
    rows = [(o, i, p, "s", datetime(2018, 1, 1), None, None) for i, (o, p) in enumerate(orders + odd)]
    t = frames_to_tables(spark, {"order_items": rows})
    got = [tuple(r) for r in products_bought_together(t, min_orders=3, basket_limit=basket_limit).collect()]
    # The lines without an order count as one order of a and of b, but not as an order of the shop.
    assert got == [("a", "b", 3, 5, 4, pytest.approx(3 * 5 / (5 * 4)))]


def test_support_and_pairs_share_one_scan(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        pairs = jobs.products_bought_together(spark, sf001)
        pairs.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    final = "".join(part.split("== Initial Plan ==")[0] for part in plan.split("== Final Plan =="))
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "isnull(order_id" not in line]
    assert len(scans) == 1, plan
