"""Payments matched to the order lines they pay for, while both arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.workspace import job_folder
from bazaar.sources.tables import load_tables
from bazaar.streaming.totals import StreamPaths, order_side, stream_table

ALLOWED_DELAY = "30 days"
"""How much older than the newest row of its stream a row may be when it arrives."""

LONGEST_SHIPPING = "30 days"
"""Longest time from an order's purchase to the shipping limit of its lines."""

MATCH = [
    "order_id", "payment_sequential", "payment_type", "payment_value", "order_item_id", "product_id", "seller_id", "price", "freight_value", "paid_at", "ship_by"
]


def match_payments(payments: DataFrame, items: DataFrame, purchases: DataFrame, delay: str = ALLOWED_DELAY) -> DataFrame:
    """Every pair of a payment and a line of the same order, from two streams or two tables.

    Payments carry no time, so they take that of their order from ``purchases`` (``order_id``,
    ``paid_at``). A line's shipping limit follows the purchase within ``LONGEST_SHIPPING``, which
    bounds how long either side waits: once both watermarks have passed, its state is dropped.
    """
    paid = payments.join(purchases, "order_id").withWatermark("paid_at", delay)
    lines = items.select(
        F.col("order_id").alias("line_order_id"), "order_item_id", "product_id", "seller_id", "price", "freight_value", F.col("shipping_limit_date").cast("timestamp").alias("ship_by")
    ).withWatermark("ship_by", delay)
    same_order = F.col("order_id") == F.col("line_order_id")
    in_time = (F.col("ship_by") >= F.col("paid_at")) & (F.col("ship_by") <= F.col("paid_at") + F.expr(f"interval {LONGEST_SHIPPING}"))
    return paid.join(lines, same_order & in_time).select(*MATCH)


def streaming_payment_line_match(
    spark: SparkSession, source: str, folder: str | None = None, arrivals: str | None = None, delay: str = ALLOWED_DELAY
) -> DataFrame:
    """Stream ``payments`` and ``order_items`` from ``arrivals`` and write each match once.

    Payments of orders without a purchase time, and lines outside the shipping time, match
    nothing. Repeated rows match each time. Rerunning with the same ``folder`` resumes.
    """
    paths = StreamPaths.under(folder or job_folder(spark, "streaming_payment_line_match"))
    bought = F.col("order_purchase_timestamp")
    orders = load_tables(spark, source).shop_orders.filter(bought.isNotNull())
    purchases = order_side(orders.groupBy("order_id").agg(F.max(bought).cast("timestamp").alias("paid_at")))
    matches = match_payments(*(stream_table(spark, arrivals or source, name) for name in ("payments", "order_items")), purchases, delay)
    query = (
        matches.writeStream.queryName("payment_line_match")
        .format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(matches.schema).parquet(paths.output)
