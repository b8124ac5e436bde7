"""What later exports of order rows change: revenue already reported, and order statuses.

An order's state at an export is its most advanced snapshot among all rows exported until then
(:mod:`bazaar.operators.snapshots`). An export only changes orders that it has rows of, so stored
results are brought up to date from those orders alone. Each export is one version of the stored
table: the next export starts from it, and one that was already applied is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import versions
from bazaar.functions.common import is_live, month_start
from bazaar.operators.lines import order_line_totals
from bazaar.operators.snapshots import merge_order_snapshots, order_snapshots, snapshot_rank
from bazaar.sources.tables import Tables

FIRST = "0"
"""Label of the version made from the first export alone."""


def _months(**states: Column) -> Column:
    """Per state of an order, its purchase month if it is live and has one."""

    def month(name: str) -> Column:
        return F.when(is_live(f"{name}.order_status"), month_start(f"{name}.order_purchase_timestamp"))

    return F.array(*(F.struct(month(name).alias("sale_month"), weight.alias("weight")) for name, weight in states.items()))


def _placed(states: DataFrame, order_items: DataFrame, months: Column) -> DataFrame:
    """(sale_month, weight, order_gross): the revenue of orders with lines, once per live state."""
    rows = states.select("order_id", F.explode(months).alias("s")).select("order_id", "s.*").filter(F.col("sale_month").isNotNull())
    return rows.join(order_line_totals(order_items), "order_id")


def _total(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("order_gross"))), F.lit(0)).cast("decimal(38,2)")


def restated_monthly_revenue(t: Tables, updates: DataFrame) -> DataFrame:
    """Live gross revenue per purchase month as first reported and as known after all updates.

    Both states of an order come from one grouping of its snapshots. A month is listed if either
    state has a live order with at least one line in it.
    """
    rank = snapshot_rank()
    states = order_snapshots(t.shop_orders, updates).groupBy("order_id").agg(
        F.max(F.when(F.col("exported_at").isNull(), rank)).alias("reported"), F.max(rank).alias("current")
    )
    rows = _placed(states, t.order_items, _months(reported=F.lit(1), current=F.lit(2)))
    totals = rows.groupBy("sale_month").agg(
        _total(F.col("weight") == 1).alias("reported_revenue"), _total(F.col("weight") == 2).alias("current_revenue")
    )
    change = (F.col("current_revenue") - F.col("reported_revenue")).cast("decimal(38,2)")
    return totals.withColumn("revenue_change", change)


def changed_orders(t: Tables, updates: DataFrame, exported_at: datetime) -> DataFrame:
    """``order_id`` with its state ``before`` (null for a new order) and ``after`` one export.

    Only orders with rows in that export are read from the earlier ones.
    """
    made, rank = F.col("exported_at"), snapshot_rank()
    touched = updates.filter(made == F.lit(exported_at)).select("order_id").distinct()
    known = order_snapshots(t.shop_orders, updates.filter(made <= F.lit(exported_at))).join(touched, "order_id", "left_semi")
    older = made.isNull() | (made < F.lit(exported_at))
    return known.groupBy("order_id").agg(F.max(F.when(older, rank)).alias("before"), F.max(rank).alias("after"))


def _apply_exports(updates: DataFrame, table: str, first: Callable[[], DataFrame], step: Callable[[DataFrame, datetime], DataFrame]) -> list[str]:
    """Make the missing versions of a stored table, one per export in time order.

    Returns the folders of all versions. ``step`` gives the rows after an export from the stored
    rows before it.
    """
    spark = updates.sparkSession
    exports = [r[0] for r in updates.select("exported_at").distinct().orderBy("exported_at").collect()]
    done = versions.committed(spark, table)
    stored = spark.read.parquet(done[FIRST]) if FIRST in done else versions.publish(first(), table, FIRST)
    for made in exports:
        label = made.strftime("%Y%m%dT%H%M%S%f")
        if label in done:
            stored = spark.read.schema(stored.schema).parquet(done[label])
        else:
            stored = versions.publish(step(stored, made), table, label)
    return list(versions.committed(spark, table).values())


def apply_revenue_changes(t: Tables, updates: DataFrame, table: str) -> DataFrame:
    """Keep live gross revenue per purchase month current in ``table`` as exports arrive.

    Each export adds and subtracts the revenue of the orders it changes. Returns one row per
    export and month with live orders before or after it: ``exported_at``, ``sale_month``,
    ``revenue`` after the export and ``revenue_change``. Exports applied by an earlier run are
    only read.
    """
    empty = F.lit(0).cast("decimal(38,2)")
    made_column = F.lit(None).cast("timestamp_ntz").alias("exported_at")

    def first() -> DataFrame:
        states = merge_order_snapshots(None, t.shop_orders).select("order_id", F.struct("order_status", "order_purchase_timestamp").alias("current"))
        rows = _placed(states, t.order_items, _months(current=F.lit(1))).groupBy("sale_month")
        return rows.agg(_total(F.lit(True)).alias("revenue"), F.count("*").alias("orders")).select(made_column, "sale_month", "revenue", empty.alias("revenue_change"), "orders")

    def step(stored: DataFrame, made: datetime) -> DataFrame:
        rows = _placed(changed_orders(t, updates, made), t.order_items, _months(before=F.lit(-1), after=F.lit(1)))
        signed = F.coalesce(F.col("order_gross"), F.lit(0)) * F.col("weight")
        changes = rows.groupBy("sale_month").agg(
            F.sum(signed).cast("decimal(38,2)").alias("change"), F.sum("weight").alias("more")
        )
        joined = stored.filter("orders > 0").select("sale_month", "revenue", "orders").join(changes, "sale_month", "full")
        change = F.coalesce("change", empty)
        return joined.select(
            F.lit(made).cast("timestamp_ntz").alias("exported_at"),
            "sale_month",
            (F.coalesce("revenue", empty) + change).cast("decimal(38,2)").alias("revenue"),
            change.alias("revenue_change"),
            (F.coalesce("orders", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("orders"),
        )

    folders = _apply_exports(updates, table, first, step)
    return updates.sparkSession.read.parquet(*folders).filter("exported_at is not null").select("exported_at", "sale_month", "revenue", "revenue_change")


def extend_status_history(t: Tables, updates: DataFrame, table: str) -> DataFrame:
    """Keep the periods of every order's status in ``table`` as exports arrive.

    Returns ``order_id``, ``order_status``, ``valid_from`` (null from the first export on) and
    ``valid_to`` (null while the status holds). An export closes the open period of each order
    whose status it changes and opens a new one; statuses compare exactly as stored.
    """
    never = F.lit(None).cast("timestamp_ntz")

    def first() -> DataFrame:
        return merge_order_snapshots(None, t.shop_orders).select("order_id", "order_status", never.alias("valid_from"), never.alias("valid_to"))

    def step(stored: DataFrame, made: datetime) -> DataFrame:
        now = F.lit(made).cast("timestamp_ntz")
        same = F.col("before.order_status").eqNullSafe(F.col("after.order_status"))
        changed = changed_orders(t, updates, made).filter(F.col("before").isNull() | ~same).select("order_id", "after.order_status")
        ends = F.when(F.col("valid_to").isNull() & F.col("changed"), now).otherwise(F.col("valid_to"))
        closed = stored.join(changed.select("order_id", F.lit(True).alias("changed")), "order_id", "left")
        closed = closed.select("order_id", "order_status", "valid_from", ends.alias("valid_to"))
        return closed.union(changed.select("order_id", "order_status", now.alias("valid_from"), never.alias("valid_to")))

    newest = _apply_exports(updates, table, first, step)[-1]
    return updates.sparkSession.read.parquet(newest)
