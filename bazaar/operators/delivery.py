"""Orders on their way, and how long customers wait, counting orders that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.common import is_live
from bazaar.functions.workspace import materialize
from bazaar.operators.snapshots import merge_order_snapshots
from bazaar.sources.tables import Tables


def orders_in_transit_by_day(t: Tables, updates: DataFrame) -> DataFrame:
    """Orders handed over, delivered and in transit at the end of each calendar day.

    Every order adds one on its handover day and takes one away on its delivery day. The running
    sum starts in every month from the sum of the months before, so no task needs all days. Orders
    delivered before their handover are left out, and so are orders without a delivery time whose
    status is not exactly ``shipped``.
    """
    handover, delivery = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    orders = merge_order_snapshots(t.shop_orders, updates).filter(
        handover.isNotNull() & F.coalesce(delivery >= handover, F.col("order_status") == "shipped")
    )
    events = F.array(
        F.struct(F.to_date(handover).alias("day"), F.lit(1).alias("handed_over"), F.lit(0).alias("delivered")),
        F.struct(F.to_date(delivery).alias("day"), F.lit(0).alias("handed_over"), F.lit(1).alias("delivered")),
    )
    changes = orders.select(F.explode(events).alias("e")).select("e.*").filter("day is not null")
    changes = materialize(changes.groupBy("day").agg(F.sum("handed_over").alias("handed_over"), F.sum("delivered").alias("delivered")))

    span = changes.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    month, net = F.trunc("day", "month"), F.col("handed_over") - F.col("delivered")
    monthly = changes.groupBy(month.alias("month")).agg(F.sum(net).alias("net"))
    monthly = monthly.withColumn("last", changes.agg(F.trunc(F.max("day"), "month")).scalar())
    later = F.explode(F.sequence(F.add_months("month", 1), "last", F.expr("interval 1 month")))
    carried = monthly.filter("month < last").select(later.alias("month"), "net").groupBy("month").agg(F.sum("net").alias("carried"))
    filled = days.join(changes, "day", "left").fillna(0, ["handed_over", "delivered"]).withColumn("month", month)
    so_far = F.sum(net).over(Window.partitionBy("month").orderBy("day"))
    return filled.withColumn("so_far", so_far).join(carried, "month", "left").select(
        "day", "handed_over", "delivered", (F.col("so_far") + F.coalesce("carried", F.lit(0))).alias("in_transit")
    )


def delivery_time_survival(t: Tables, updates: DataFrame) -> DataFrame:
    """Share of live orders still waiting after each number of days (a Kaplan-Meier estimate).

    Open orders count as waiting until the latest purchase time of all live orders. Left out are
    orders delivered before their purchase and undelivered ones with the exact status
    ``delivered``. The final sums run over one row per number of days.
    """
    bought, delivery = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = merge_order_snapshots(t.shop_orders, updates).filter(is_live() & bought.isNotNull())
    orders = materialize(orders.select(bought, delivery, (F.col("order_status") == "delivered").alias("closed")))
    end = F.coalesce(delivery, orders.agg(F.max(bought)).scalar())
    known = orders.filter(F.coalesce(delivery >= bought, ~F.col("closed")))
    waits = known.groupBy(F.timestamp_diff("DAY", bought, end).alias("wait_days")).agg(
        F.count("*").alias("orders"), F.count(delivery).alias("delivered_orders")
    )
    longer = Window.orderBy(F.desc("wait_days"))
    waits = waits.withColumn("at_risk", F.sum("orders").over(longer)).filter("delivered_orders > 0")
    share = F.product(1 - F.col("delivered_orders") / F.col("at_risk")).over(Window.orderBy("wait_days"))
    return waits.select("wait_days", "at_risk", "delivered_orders", share.alias("share_waiting"))
