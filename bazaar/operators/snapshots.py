"""Merge newly arrived order snapshots into a current-orders table keyed by ``order_id``.

Orders are exported as snapshots: the same order may arrive again with a later status
and more milestones, and a batch may hold an older and a newer snapshot of one order.
The merge keeps the most advanced row per ``order_id``: the furthest step that its status or
its milestones show, then the furthest status, then the newest export, then more milestone
times and the latest one. A stale row that arrives late therefore never undoes progress, a
correction replaces the row that it corrects, and batches merged in any order give the same
table. The choice is an aggregate (``max``) rather than a window, so an order with very many
rows is reduced inside each task before the shuffle.

A merge reads the latest version of the stored table and writes the next one
(:mod:`bazaar.functions.versions`), so readers never see a half-written table and a failed merge
leaves the previous version intact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import versions
from bazaar.sources.schema import ORDER_UPDATES, SCHEMAS

# The step that an order has reached once a milestone time is known.
MILESTONES = {
    "order_approved_at": 2,
    "order_delivered_carrier_date": 5,
    "order_delivered_customer_date": 6,
}

# How far an order has progressed, by status; unknown or dirty statuses rank lowest.
STATUS_PROGRESS = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "delivered": 6,
    "canceled": 7,
    "unavailable": 7,
}


def _progress() -> F.Column:
    status = F.col("order_status")
    rank = F.lit(0)
    for name, value in STATUS_PROGRESS.items():
        rank = F.when(status == name, value).otherwise(rank)
    return rank


def order_snapshots(*exports: DataFrame | None) -> DataFrame:
    """All rows with an ``order_id`` of several exports, in the columns of a later export.

    ``exported_at`` is null for rows of an export without it, which is older than all others.
    """
    columns = ORDER_UPDATES.fieldNames()
    made = F.lit(None).cast("timestamp_ntz").alias("exported_at")
    rows = [e.select(*columns[:-1], "exported_at" if "exported_at" in e.columns else made) for e in exports if e is not None]
    return reduce(DataFrame.unionByName, rows).filter(F.col("order_id").isNotNull())


def snapshot_rank() -> Column:
    """A struct with all columns of a snapshot; the current row of an order has its maximum."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in MILESTONES), F.lit(0))
    steps = (F.when(F.col(c).isNotNull(), step) for c, step in MILESTONES.items())
    return F.struct(
        F.greatest(_progress(), *steps).alias("reached"),
        _progress().alias("progress"),
        F.col("exported_at"),
        filled.alias("filled"),
        F.greatest(*map(F.col, MILESTONES)).alias("latest"),
        *map(F.col, SCHEMAS["shop_orders"].fieldNames()),
    )


def merge_order_snapshots(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """One row per non-null ``order_id`` of ``current`` and ``updates`` combined.

    Columns are the eight declared order columns and ``exported_at``, the export that the row
    comes from (null for the first).
    """
    best = order_snapshots(updates, current).groupBy("order_id").agg(F.max(snapshot_rank()).alias("row"))
    return best.select(*[F.col(f"row.{c}").alias(c) for c in ORDER_UPDATES.fieldNames()])


def merge_into(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the versioned current-orders table at ``table`` and return
    the new version's rows."""
    return versions.publish(merge_order_snapshots(versions.current(spark, table, ORDER_UPDATES), updates), table)
