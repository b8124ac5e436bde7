"""Analyses over later order exports, compared with plain Python over whole order states."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.functions import versions
from bazaar.operators import approx, delivery, facts, quality, restatements
from bazaar.operators.snapshots import merge_order_snapshots
from bazaar.plans import jobs
from bazaar.sources.schema import ORDER_UPDATES
from bazaar.sources.tables import frames_to_tables, load_tables, read_order_updates

DEAD = ("canceled", "unavailable", None)
JAN, FEB = datetime(2018, 1, 5, 10), datetime(2018, 2, 7, 9)
EXPORTS = [datetime(2018, 11, 6), datetime(2018, 11, 13)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def tables(spark, folder):
    return load_tables(spark, folder), read_order_updates(spark, folder)


@pytest.fixture(scope="module")
def states(tables):
    """The rows of all orders by id: from the first export (None), then after each later one."""
    t, updates = tables
    made = sorted(r[0] for r in updates.select("exported_at").distinct().collect())
    found = {None: merge_order_snapshots(None, t.shop_orders)}
    found |= {m: merge_order_snapshots(t.shop_orders, updates.filter(F.col("exported_at") <= F.lit(m))) for m in made}
    return {m: {r.order_id: r for r in df.collect()} for m, df in found.items()}


@pytest.fixture(scope="module")
def lines(tables):
    found = defaultdict(list)
    for r in tables[0].order_items.collect():
        found[r.order_id].append(r)
    return found


def month(ts: datetime) -> datetime:
    return datetime(ts.year, ts.month, 1)


def revenue(state: dict, lines: dict) -> dict:
    totals = {}
    for order_id, r in state.items():
        if r.order_status not in DEAD and r.order_purchase_timestamp and order_id in lines:
            gross = [x.price + x.freight_value for x in lines[order_id] if x.price is not None and x.freight_value is not None]
            key = month(r.order_purchase_timestamp)
            totals[key] = totals.get(key, Decimal(0)) + sum(gross, Decimal(0))
    return totals


def test_restated_revenue_equals_both_states(tables, states, lines):
    old, new = revenue(states[None], lines), revenue(states[max(m for m in states if m)], lines)
    expected = {m: (old.get(m, 0), new.get(m, 0), new.get(m, 0) - old.get(m, 0)) for m in old.keys() | new.keys()}
    rows = restatements.restated_monthly_revenue(*tables).collect()
    assert {r.sale_month: (r.reported_revenue, r.current_revenue, r.revenue_change) for r in rows} == expected
    assert len(rows) == len(expected) and any(r.revenue_change for r in rows)


def test_stored_revenue_equals_a_recomputation_after_every_export(tables, states, lines):
    t, updates = tables
    table = tempfile.mkdtemp(prefix="revenue-", dir="/tmp")
    made = sorted(m for m in states if m)
    for waiting in (made[:1], made, made):
        got = restatements.apply_revenue_changes(t, updates.filter(F.col("exported_at").isin(waiting)), table).collect()
    expected = {}
    for before, after in zip([None, *made], made, strict=False):
        old, new = revenue(states[before], lines), revenue(states[after], lines)
        expected |= {(after, m): (new.get(m, 0), new.get(m, 0) - old.get(m, 0)) for m in old.keys() | new.keys()}
    assert {(r.exported_at, r.sale_month): (r.revenue, r.revenue_change) for r in got} == expected and len(got) == len(expected)


def test_status_history_equals_all_states(tables, states):
    t, updates = tables
    table, expected = tempfile.mkdtemp(prefix="history-", dir="/tmp"), {}
    made = [None, *sorted(m for m in states if m)]
    for m in made:
        for order_id, r in states[m].items():
            periods = expected.setdefault(order_id, [])
            if not periods or periods[-1][0] != r.order_status:
                if periods:
                    periods[-1][2] = m
                periods.append([r.order_status, m, None])
    for waiting in (made[1:2], made[1:], made[1:]):
        got = restatements.extend_status_history(t, updates.filter(F.col("exported_at").isin(waiting)), table).collect()
    assert Counter(map(tuple, got)) == Counter((o, *p) for o, periods in expected.items() for p in periods)


def test_a_late_cancellation_restates_its_month(spark):
    t = frames_to_tables(
        spark,
        {
            "shop_orders": [("a", "c", "delivered", JAN, JAN, JAN, JAN, FEB), ("b", "c", "shipped", JAN, JAN, JAN, None, FEB)],
            "order_items": [("a", 1, "p", "s", FEB, Decimal("10.00"), Decimal("1.00")), ("b", 1, "p", "s", FEB, Decimal("5.00"), None), ("b", 2, "p", "s", FEB, Decimal("5.00"), Decimal("2.00"))],
        },
    )
    late = [("a", "c", "canceled", JAN, JAN, JAN, JAN, FEB, EXPORTS[0]), ("b", "c", "processing", JAN, JAN, None, None, FEB, EXPORTS[0]), ("n", "c", "created", FEB, None, None, None, FEB, EXPORTS[1])]
    got = restatements.restated_monthly_revenue(t, spark.createDataFrame(late, ORDER_UPDATES)).collect()
    assert [tuple(r) for r in got] == [(month(JAN), Decimal("18.00"), Decimal("7.00"), Decimal("-11.00"))]


def test_the_newest_export_wins_among_equal_steps(spark):
    """A corrected account replaces the old one, and a damaged status does not replace a known one."""
    rows = [
        ("a", "z", "shipped", JAN, JAN, JAN, None, FEB, None),
        ("a", "c", "shipped", JAN, JAN, JAN, None, FEB, EXPORTS[0]),
        ("b", "c", "unavailable", JAN, JAN, JAN, None, FEB, EXPORTS[0]),
        ("b", "c", "canceled", JAN, JAN, JAN, None, FEB, EXPORTS[1]),
        ("d", "c", "delivered", JAN, JAN, JAN, FEB, FEB, None),
        ("d", "c", None, JAN, JAN, JAN, FEB, FEB, EXPORTS[1]),
    ]
    got = merge_order_snapshots(None, spark.createDataFrame(rows, ORDER_UPDATES)).collect()
    assert {r.order_id: (r.customer_id, r.order_status) for r in got} == {"a": ("c", "shipped"), "b": ("c", "canceled"), "d": ("c", "delivered")}


def smallest(df, key, *columns) -> dict:
    found = {}
    for r in df.collect():
        have = found.setdefault(r[key], [None] * len(columns))
        for i, c in enumerate(columns):
            if r[c] is not None and (have[i] is None or r[c] < have[i]):
                have[i] = r[c]
    return found


def test_facts_hold_every_distinct_line(tables, states):
    t, updates = tables
    orders = states[max(m for m in states if m)]
    accounts = smallest(t.customers, "customer_id", "customer_unique_id", "customer_zip_code_prefix")
    products, sellers = smallest(t.products, "product_id", "product_category_name"), smallest(t.sellers, "seller_id", "seller_zip_code_prefix")
    expected = Counter()
    for x in {tuple(r) for r in t.order_items.collect()}:
        o = orders.get(x[0])
        account = (o and o.customer_id, *(accounts.get(o.customer_id) if o and o.customer_id in accounts else (None, None)))
        gross = x[5] + x[6] if x[5] is not None and x[6] is not None else None
        at = o and o.order_purchase_timestamp
        expected[(*x, gross, o and o.order_status, bool(o and o.order_status not in DEAD), at, at and month(at), *account, products.get(x[2], [None])[0] if x[2] else None, sellers.get(x[3], [None])[0])] += 1
    assert Counter(map(tuple, facts.order_line_facts(t, updates).collect())) == expected


def test_a_failed_write_leaves_the_facts_readable(spark, folder):
    table = tempfile.mkdtemp(prefix="facts-", dir="/tmp")
    first = versions.publish(spark.range(3), table)
    with pytest.raises(Exception, match="broken row"):
        versions.publish(spark.range(9).select(F.when(F.col("id") > 5, F.raise_error(F.lit("broken row")).cast("long")).otherwise(F.col("id")).alias("id")), table)
    assert versions.current(spark, table, first.schema).count() == 3
    versions.publish(spark.range(5), table)
    assert versions.current(spark, table, first.schema).count() == 5 and first.count() == 3
    assert jobs.build_order_line_facts(spark, folder).count() == load_tables(spark, folder).order_items.distinct().count()


def test_price_changes_follow_each_product(tables, states, lines):
    sales = defaultdict(dict)
    for order_id, o in states[max(m for m in states if m)].items():
        for x in lines.get(order_id, []):
            if o.order_status not in DEAD and o.order_purchase_timestamp and x.product_id and x.price is not None:
                at = sales[x.product_id]
                at[o.order_purchase_timestamp] = max(x.price, at.get(o.order_purchase_timestamp, x.price))
    expected = Counter()
    for product, prices in sales.items():
        last = (None, None)
        for at in sorted(prices):
            expected[(product, at, prices[at], *last, None if last[1] is None else prices[at] - last[1])] += 1
            last = (at, prices[at])
    assert Counter(map(tuple, facts.price_change_since_last_sale(*tables).collect())) == expected


def test_orders_in_transit_equal_a_count_per_day(tables, states):
    spans = []
    for o in states[max(m for m in states if m)].values():
        a, b = o.order_delivered_carrier_date, o.order_delivered_customer_date
        if a and (b >= a if b else o.order_status == "shipped"):
            spans.append((a.date(), b and b.date()))
    day, last, expected = min(a for a, _ in spans), max(max(a, b or a) for a, b in spans), []
    while day <= last:
        counts = sum(a == day for a, _ in spans), sum(b == day for _, b in spans), sum(a <= day and (b is None or b > day) for a, b in spans)
        expected.append((day, *counts))
        day += timedelta(days=1)
    assert sorted(map(tuple, delivery.orders_in_transit_by_day(*tables).collect())) == expected


def test_waiting_share_equals_a_plain_estimate(tables, states):
    live = [o for o in states[max(m for m in states if m)].values() if o.order_status not in DEAD and o.order_purchase_timestamp]
    end, waits = max(o.order_purchase_timestamp for o in live), []
    for o in live:
        at = o.order_delivered_customer_date
        if at and at >= o.order_purchase_timestamp or not at and o.order_status != "delivered":
            waits.append((((at or end) - o.order_purchase_timestamp).days, bool(at)))
    share, expected = 1.0, []
    for days in sorted({d for d, done in waits if done}):
        at_risk, done = sum(d >= days for d, _ in waits), sum(d == days and done for d, done in waits)
        share *= 1 - done / at_risk
        expected.append((days, at_risk, done, share))
    got = sorted(map(tuple, delivery.delivery_time_survival(*tables).collect()))
    assert [r[:3] for r in got] == [e[:3] for e in expected]
    assert all(math.isclose(r[3], e[3], abs_tol=1e-12) for r, e in zip(got, expected, strict=True))


def test_lost_accounts_are_within_five_percent(spark, sf001):
    buyers = defaultdict(set)
    for r in load_tables(spark, sf001).shop_orders.filter("customer_id is not null and order_purchase_timestamp is not null").collect():
        at = r.order_purchase_timestamp
        buyers[datetime(at.year, at.month - (at.month - 1) % 3, 1)].add(r.customer_id)
    rows = jobs.approx_lost_accounts(spark, sf001).collect()
    assert {(r[0], r[1]) for r in rows} == {(a, b) for a in buyers for b in buyers if a < b} and len(rows) == len({(r[0], r[1]) for r in rows})
    for a, b, lost in rows:
        assert abs(lost - len(buyers[a] - buyers[b])) <= 0.05 * len(buyers[a] | buyers[b])


def test_lost_accounts_with_small_sketches(spark):
    """Estimates from sketches much smaller than the sets stay near the truth."""
    rows = [(str(i), f"c{i % 30_000 if i < 30_000 else i - 10_000}", "delivered", JAN if i < 30_000 else datetime(2018, 8, 1), None, None, None, None) for i in range(60_000)]
    t = frames_to_tables(spark, {"shop_orders": rows})
    (row,) = approx.lost_accounts(approx.quarterly_buyers(t, lg_k=12)).collect()
    assert abs(row.lost_accounts - 20_000) <= 0.05 * 50_000


def plain(value) -> str:
    return str(value).rstrip("0") if getattr(value, "microsecond", 0) else str(value)


def test_profiles_equal_plain_counts(tables, spark):
    t, updates = tables
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.profile_marketplace_tables(t, updates).collect()}
    assert len(got) == 43
    for name, df in [*t.items(), ("order_updates", updates)]:
        rows = df.collect()
        for c in df.columns:
            values = [r[c] for r in rows if r[c] is not None]
            written = [plain(v) for v in (min(values), max(values))] if values else [None, None]
            assert got[name, c] == (len(rows), len(rows) - len(values), len(set(values)), *written), (name, c)
    empty = quality.column_profiles(t.sellers.limit(0), "sellers").collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0, None, None)] * 2


def test_profile_of_nulls_and_repeated_rows(spark):
    df = spark.createDataFrame([("b", None, 2), ("b", None, 2), (None, None, 10), ("", None, None)], "a string, b string, c int")
    assert [tuple(r) for r in quality.column_profiles(df, "t").collect()] == [
        ("t", "a", 4, 1, 2, "", "b"),
        ("t", "b", 4, 4, 0, None, None),
        ("t", "c", 4, 1, 2, "2", "10"),
    ]
