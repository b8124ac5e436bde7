"""Seller revenue, growth, delivery performance and local trade.

One seller may hold a tenth of all order lines. Every seller-level result here is a
partially aggregated ``groupBy``, so that seller contributes one row per task to the
shuffle, and the seller catalogue is only ever joined after lines are reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.common import gross, is_live, round_change
from bazaar.operators.lines import live_order_months
from bazaar.operators.products import live_order_counts
from bazaar.operators.ranking import global_rank
from bazaar.operators.trends import delivered_orders
from bazaar.sources.tables import Tables


def seller_revenue_ranking(t: Tables) -> DataFrame:
    """Every seller of live order lines ranked by gross revenue, with units and orders.

    ``revenue_rank`` is 1 + the number of sellers with a strictly larger total; sellers
    with a null total share the last rank. Sellers need not be in the catalogue.
    """
    n = F.col("n")
    per_seller = (
        t.order_items.join(live_order_counts(t.shop_orders), "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum(gross() * n).cast("decimal(38,2)").alias("total_revenue"),
            F.sum(n).cast("bigint").alias("items"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    return global_rank(per_seller, F.desc_nulls_last("total_revenue"), "revenue_rank").select(
        "seller_id", "total_revenue", "items", "orders", "revenue_rank"
    )


SELLER_REVENUE_RANKING_SQL = """
WITH s AS (
  SELECT oi.seller_id, CAST(sum(oi.price + oi.freight_value) AS DECIMAL(38,2)) AS total_revenue,
         count(*) AS items, count(DISTINCT oi.order_id) AS orders
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY oi.seller_id
)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank
FROM s
"""


def seller_monthly_growth(t: Tables) -> DataFrame:
    """Live gross revenue per seller and month, with the percentage change from that
    seller's previous month with sales (months without sales are skipped, not zero)."""
    n = F.col("n")
    monthly = (
        t.order_items.join(live_order_months(t), "order_id")
        .groupBy("seller_id", "sale_month")
        .agg(F.sum(gross() * n).cast("decimal(38,2)").alias("monthly_total"))
    )
    w = Window.partitionBy("seller_id").orderBy("sale_month")
    return monthly.withColumn("previous", F.lag("monthly_total").over(w)).select(
        "seller_id",
        "sale_month",
        "monthly_total",
        round_change(F.col("monthly_total"), F.col("previous")).alias("monthly_change"),
    )


SELLER_MONTHLY_GROWTH_SQL = """
WITH ms AS (
  SELECT oi.seller_id, date_trunc('month', o.order_purchase_timestamp) AS sale_month,
         CAST(sum(oi.price + oi.freight_value) AS DECIMAL(38,2)) AS monthly_total
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
    AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2
), j AS (
  SELECT *, CAST((monthly_total - prev) * 100 AS HUGEINT) * 10000 AS n,
         CAST(prev * 100 AS HUGEINT) AS d
  FROM (SELECT *, lag(monthly_total) OVER (PARTITION BY seller_id ORDER BY sale_month) AS prev
        FROM ms)
)
SELECT seller_id, sale_month, monthly_total,
       CASE WHEN prev <> 0 THEN CAST(CAST(
         sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
         AS DECIMAL(38,2)) END AS monthly_change
FROM j
"""


def seller_delivery_performance(t: Tables) -> DataFrame:
    """Per seller: delivered orders, how many arrived after the estimate, and mean days
    from purchase to customer delivery.

    Each distinct delivered order row is paired with the distinct sellers of its lines.
    An order id with two different delivered rows counts once in the counts and once per
    row in the mean.
    """
    sellers = t.order_items.select("order_id", "seller_id").distinct()
    pairs = delivered_orders(t).select("order_id", "late", "delivery_days").join(
        sellers, "order_id"
    )
    return pairs.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count_distinct(F.when(F.col("late"), F.col("order_id"))).alias("late_orders"),
        F.avg("delivery_days").alias("mean_delivery_days"),
    )


SELLER_DELIVERY_PERFORMANCE_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), s AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT s.seller_id,
       count(DISTINCT d.order_id) AS delivered_orders,
       count(DISTINCT CASE WHEN d.order_delivered_customer_date > d.order_estimated_delivery_date
                           THEN d.order_id END) AS late_orders,
       avg(epoch_us(d.order_delivered_customer_date) - epoch_us(d.order_purchase_timestamp))
         / 86400000000.0 AS mean_delivery_days
FROM d JOIN s ON d.order_id = s.order_id
GROUP BY s.seller_id
"""


def local_seller_share(t: Tables) -> DataFrame:
    """Per seller: live order lines and those where seller and buyer share a zip prefix.

    Distinct (account, prefix) and (seller, prefix) pairs are joined exactly; lines
    without both an account and a seller match drop out, and every remaining joined row
    counts. Lines are first counted per (order, seller) and live rows per (order, account),
    so the wide joins carry counts instead of individual lines. They are summed per seller
    and buyer prefix before the sellers are joined, so a busy seller has a row per prefix.
    """
    lines = t.order_items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("k"))
    buyers = (
        t.shop_orders.filter(is_live())
        .groupBy("order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_pair = (
        lines.join(buyers, "order_id")
        .groupBy("customer_id", "seller_id")
        .agg(F.sum(F.col("k") * F.col("n")).alias("lines"))
    )
    customers = t.customers.select("customer_id", "customer_zip_code_prefix").distinct()
    sellers = t.sellers.select("seller_id", "seller_zip_code_prefix").distinct()
    local = F.col("customer_zip_code_prefix") == F.col("seller_zip_code_prefix")
    per_prefix = (
        per_pair.join(customers, "customer_id")
        .groupBy("seller_id", "customer_zip_code_prefix")
        .agg(F.sum("lines").alias("lines"))
    )
    return (
        per_prefix.join(sellers, "seller_id")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.when(local, F.col("lines"))), F.lit(0))
            .cast("bigint")
            .alias("local_lines"),
        )
    )


LOCAL_SELLER_SHARE_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM customers),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers)
SELECT oi.seller_id, count(*) AS lines,
       count(*) FILTER (WHERE c.customer_zip_code_prefix = s.seller_zip_code_prefix) AS local_lines
FROM order_items oi
JOIN shop_orders o ON oi.order_id = o.order_id
JOIN c ON o.customer_id = c.customer_id
JOIN s ON oi.seller_id = s.seller_id
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY oi.seller_id
"""
