"""Building blocks shared by the analyses: per-order line totals and live orders.

Most analyses join order lines to orders and then group by something of the order (month,
season, account). Summing the lines per order first and joining the per-order totals is
the same result, because sums of partial sums skip nulls exactly as the flat sum does,
and it shrinks the join input at scale. Aggregating by ``order_id`` also leaves the data
partitioned by that key, so the following join on ``order_id`` reuses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.common import gross, is_live, month_start


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Per ``order_id`` of ``order_items``: gross sum and line counts.

    Columns: ``order_id``, ``order_gross`` (sum of price + freight skipping null terms,
    null if none), ``lines`` (rows, repeated rows each time) and ``gross_terms``
    (rows with a non-null gross).
    """
    g = gross()
    return order_items.groupBy("order_id").agg(
        F.sum(g).alias("order_gross"),
        F.count(F.lit(1)).alias("lines"),
        F.count(g).alias("gross_terms"),
    )


def live_orders(shop_orders: DataFrame) -> DataFrame:
    """Rows of ``shop_orders`` whose status is live, every row kept as stored."""
    return shop_orders.filter(is_live())


def live_order_totals(t, *order_columns: str) -> DataFrame:
    """Live order rows joined to their per-order line totals.

    One row per live ``shop_orders`` row that has at least one line; repeated order rows
    stay repeated, so each one counts its lines again, as a flat join would. Keeps
    ``order_columns`` of the order and the totals of :func:`order_line_totals`.
    """
    orders = live_orders(t.shop_orders).select(*dict.fromkeys(["order_id", *order_columns]))
    return orders.join(order_line_totals(t.order_items), "order_id")


def live_order_months(t) -> DataFrame:
    """``order_id``, ``sale_month`` and ``n`` (always 1): one row per live order row with a
    purchase time.

    Rows are not pre-aggregated: repeated order rows are rare, and keeping the rows lets
    the join with per-order line totals use one shuffle on ``order_id`` for this side
    while reusing the totals' own partitioning. Callers weight by ``n`` so that a
    pre-aggregated input with row counts works the same way.
    """
    ts = F.col("order_purchase_timestamp")
    return (
        live_orders(t.shop_orders)
        .filter(ts.isNotNull())
        .select("order_id", month_start(ts).alias("sale_month"), F.lit(1).alias("n"))
    )
