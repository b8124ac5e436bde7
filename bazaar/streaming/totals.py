"""Structured Streaming jobs that keep marketplace totals current.

New table files arrive in a folder; each job reads them as a stream with the declared
schema, keeps its running state in a checkpoint folder and records its totals after every
micro-batch. Restarting a job with the same checkpoint resumes where it stopped: the file
source remembers which files it has read and the aggregation state is restored, so no row
is counted twice or lost.

Aggregates run in ``update`` mode: the state holds one row per key (month, seller,
category, ...), and each micro-batch writes only the keys it changed, with their new
totals, to its own ``batch_id=N`` folder, so a batch's cost grows with its changes rather than
with the number of keys. A batch that is replayed after a failure writes the same keys again, as
a new attempt. The current totals are the row from the last attempt of the highest batch per key.
Streaming order lines join the order table as a static side, reduced first to one row
per order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.common import gross
from bazaar.functions.workspace import checkpoint_root, job_folder
from bazaar.operators.lines import live_order_months
from bazaar.operators.products import live_order_counts
from bazaar.sources.schema import SCHEMAS
from bazaar.sources.tables import Tables, load_tables


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its state and writes its result table."""

    checkpoint: str
    output: str

    @staticmethod
    def under(folder: str) -> StreamPaths:
        return StreamPaths(f"{folder}/checkpoint", f"{folder}/output")


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read files of one table arriving in ``folder`` as a stream, with its declared schema.

    ``file_pattern`` is a glob on names in ``folder``; by default ``<table>.parquet`` and
    ``<table>-*.parquet``, each a file or a folder of part files. New files that match are
    picked up by later micro-batches.
    """
    pattern = file_pattern or f"{{{table}.parquet,{table}-*.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_keyed_totals(
    totals: DataFrame, paths: StreamPaths, name: str, until_caught_up: bool = True
):
    """Run a streaming aggregate in update mode; micro-batch ``N`` writes the keys it
    changed, with their new totals, to ``paths.output/batch_id=N/attempt=<time>``. With
    ``until_caught_up`` it processes what is available and stops; otherwise it returns
    the running query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{paths.output}/batch_id={batch_id}/attempt={time.time_ns()}")

    writer = (
        totals.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_totals(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest totals per key from the batch folders under ``output``; null keys are
    groups of their own."""
    return (
        spark.read.parquet(output)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct("batch_id", "attempt")).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
    )


def _static(spark: SparkSession, source: str | Tables) -> Tables:
    return source if isinstance(source, Tables) else load_tables(spark, source)


def order_side(df: DataFrame) -> DataFrame:
    """Materialise the static order side of a stream-static join once per run.

    A stream-static join re-runs the static plan in every micro-batch; a reliable
    checkpoint of the reduced order rows lets each micro-batch read them instead of
    scanning and aggregating the whole order table again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def monthly_revenue_totals(items: DataFrame, order_months: DataFrame) -> DataFrame:
    """Streaming live gross revenue and lines per purchase month; ``order_months`` holds
    ``order_id``, ``sale_month`` and a row weight ``n`` of live orders."""
    n = F.col("n")
    return (
        items.join(order_months, "order_id")
        .groupBy("sale_month")
        .agg(
            F.sum(gross() * n).cast("decimal(38,2)").alias("total_revenue"),
            F.sum(n).cast("bigint").alias("items"),
        )
    )


def seller_revenue_totals(items: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Streaming live gross revenue and lines per seller; ``order_counts`` holds
    ``order_id`` and ``n``, the live rows of that order."""
    n = F.col("n")
    return (
        items.join(order_counts, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum(gross() * n).cast("decimal(38,2)").alias("total_revenue"),
            F.sum(n).cast("bigint").alias("items"),
        )
    )


def category_revenue_totals(
    items: DataFrame, order_counts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Streaming live gross revenue and lines per product category (as stored);
    ``categories`` holds ``product_id`` and ``product_category_name``."""
    n = F.col("n")
    return (
        items.join(order_counts, "order_id")
        .join(categories, "product_id")
        .groupBy("product_category_name")
        .agg(
            F.sum(gross() * n).cast("decimal(38,2)").alias("total_revenue"),
            F.sum(n).cast("bigint").alias("items"),
        )
    )


def order_status_totals(orders: DataFrame) -> DataFrame:
    """Streaming order rows per purchase day and stored status; late rows still count."""
    return orders.groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_day"), "order_status"
    ).agg(F.count(F.lit(1)).alias("order_rows"))


def payment_type_row_totals(payments: DataFrame) -> DataFrame:
    """Streaming payment rows and value per payment type (as stored, null a group)."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(38,2)").alias("total_value"),
    )


def payment_type_order_totals(payments: DataFrame) -> DataFrame:
    """Streaming distinct orders per payment type: pairs are deduplicated in state first."""
    return (
        payments.select("payment_type", "order_id")
        .dropDuplicates(["payment_type", "order_id"])
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def streaming_monthly_revenue(
    spark: SparkSession, source: str, folder: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Stream ``order_items`` from ``source`` and keep live gross revenue per month.

    State and the totals table live in ``folder`` (by default the job's
    folder below ``spark.bazaar.state.dir``, or a new run folder without that setting); rerunning with the same ``folder`` resumes. The
    streamed files arrive in ``arrivals`` (default ``source``); the order table is read
    from ``source``. The other streaming jobs take the same arguments.
    """
    paths = StreamPaths.under(folder or job_folder(spark, "streaming_monthly_revenue"))
    items = stream_table(spark, arrivals or source, "order_items")
    run_keyed_totals(
        monthly_revenue_totals(items, order_side(live_order_months(_static(spark, source)))),
        paths,
        "monthly_revenue",
    )
    return current_totals(spark, paths.output, ["sale_month"], ["total_revenue", "items"])


def streaming_seller_revenue(
    spark: SparkSession, source: str, folder: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Stream ``order_items`` and keep live gross revenue and lines per seller."""
    paths = StreamPaths.under(folder or job_folder(spark, "streaming_seller_revenue"))
    items = stream_table(spark, arrivals or source, "order_items")
    run_keyed_totals(
        seller_revenue_totals(items, order_side(live_order_counts(_static(spark, source).shop_orders))),
        paths,
        "seller_revenue",
    )
    return current_totals(spark, paths.output, ["seller_id"], ["total_revenue", "items"])


def streaming_category_revenue(
    spark: SparkSession, source: str, folder: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Stream ``order_items`` and keep live gross revenue and lines per category."""
    paths = StreamPaths.under(folder or job_folder(spark, "streaming_category_revenue"))
    items = stream_table(spark, arrivals or source, "order_items")
    static = _static(spark, source)
    run_keyed_totals(
        category_revenue_totals(
            items,
            order_side(live_order_counts(static.shop_orders)),
            static.products.select("product_id", "product_category_name"),
        ),
        paths,
        "category_revenue",
    )
    return current_totals(
        spark, paths.output, ["product_category_name"], ["total_revenue", "items"]
    )


def streaming_order_status_counts(
    spark: SparkSession, source: str, folder: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Stream ``shop_orders`` and count rows per purchase day and stored status."""
    paths = StreamPaths.under(folder or job_folder(spark, "streaming_order_status_counts"))
    orders = stream_table(spark, arrivals or source, "shop_orders")
    run_keyed_totals(order_status_totals(orders), paths, "order_status_counts")
    return current_totals(spark, paths.output, ["purchase_day", "order_status"], ["order_rows"])


def streaming_payment_type_totals(
    spark: SparkSession, source: str, folder: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Stream ``payments`` and keep rows, value and distinct orders per payment type.

    Rows and value come from one streaming aggregate; distinct orders from a second one
    over deduplicated (type, order) pairs. The two totals are joined on the type, null
    types matching each other.
    """
    folder = folder or job_folder(spark, "streaming_payment_type_totals")
    rows_paths = StreamPaths.under(f"{folder}/rows")
    orders_paths = StreamPaths.under(f"{folder}/orders")
    run_keyed_totals(
        payment_type_row_totals(stream_table(spark, arrivals or source, "payments")),
        rows_paths,
        "payment_type_rows",
    )
    run_keyed_totals(
        payment_type_order_totals(stream_table(spark, arrivals or source, "payments")),
        orders_paths,
        "payment_type_orders",
    )
    rows = current_totals(
        spark, rows_paths.output, ["payment_type"], ["payments", "total_value"]
    ).alias("r")
    orders = current_totals(spark, orders_paths.output, ["payment_type"], ["orders"]).alias("o")
    return rows.join(
        orders, F.col("r.payment_type").eqNullSafe(F.col("o.payment_type")), "full"
    ).select(
        F.coalesce("r.payment_type", "o.payment_type").alias("payment_type"),
        F.coalesce("r.payments", F.lit(0)).cast("bigint").alias("payments"),
        F.col("r.total_value").alias("total_value"),
        F.coalesce("o.orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def streaming_order_dedup(
    spark: SparkSession, source: str, folder: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Stream ``shop_orders`` and write each non-null ``order_id`` once.

    The first row seen for an id passes; later rows with that id are dropped by the
    deduplication state. The Parquet file sink commits each micro-batch exactly once, so a
    restart neither writes an id again nor loses one.
    """
    paths = StreamPaths.under(folder or job_folder(spark, "streaming_order_dedup"))
    orders = stream_table(spark, arrivals or source, "shop_orders")
    query = (
        orders.filter(F.col("order_id").isNotNull())
        .dropDuplicates(["order_id"])
        .writeStream.queryName("order_dedup")
        .format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(paths.output)
