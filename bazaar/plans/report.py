"""End-to-end jobs over catalog tables: create, load a batch, analyse, write results.

Every job here takes the folder of raw table files and a ``location`` for the tables it
keeps. Without a location, the job's folder below ``spark.bazaar.state.dir`` is used, so a
later call goes on with the same tables. Without that setting each call starts from empty
tables in a new run folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bazaar.functions import versions
from bazaar.functions.workspace import job_folder
from bazaar.operators import customers, payments, products, quality, trends
from bazaar.operators.lines import order_line_totals
from bazaar.sources.catalog import (
    create_marketplace_tables,
    load_marketplace_tables,
    loaded_tables,
    validate_and_quarantine_load,
)
from bazaar.sources.tables import Tables

# The nineteen analyses of the report, with their default parameters, in report order.
REPORT_ANALYSES: dict[str, Callable[[Tables], DataFrame]] = {
    "avg_payment_by_type": payments.avg_payment_by_type,
    "order_share_by_payment_type": payments.order_share_by_payment_type,
    "products_in_price_band": products.products_in_price_band,
    "top_sales_months": trends.top_sales_months,
    "category_price_spread": products.category_price_spread,
    "payment_stddev_by_type": payments.payment_stddev_by_type,
    "incomplete_product_categories": quality.incomplete_product_categories,
    "payment_mix_by_order_value": payments.payment_mix_by_order_value,
    "category_price_stats": products.category_price_stats,
    "repeat_customers": customers.repeat_customers,
    "customer_loyalty_segments": customers.customer_loyalty_segments,
    "top_revenue_categories": products.top_revenue_categories,
    "seasonal_sales": trends.seasonal_sales,
    "above_average_products": products.above_average_products,
    "monthly_revenue": trends.monthly_revenue,
    "purchase_frequency_segments": customers.purchase_frequency_segments,
    "top_customers_by_avg_value": customers.top_customers_by_avg_value,
    "cumulative_product_sales": trends.cumulative_product_sales,
    "monthly_growth_by_payment_type": trends.monthly_growth_by_payment_type,
}


def shared_results(t: Tables) -> list[DataFrame]:
    """What several analyses of the report start from: one row per order and one per product.

    Spark holds the shuffle files of a kept result as long as the result itself, so only those
    belong here that save much more reading than they take of the disks.
    """
    return [order_line_totals(t.order_items), products.product_price_stats(t)]


def _database_for(location: str) -> str:
    return "marketplace_" + uuid.uuid5(uuid.NAMESPACE_URL, location).hex[:12]


def create_tables_job(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Create the namespace and six empty tables (``source`` is not read)."""
    location = location or job_folder(spark, "create_marketplace_tables")
    return create_marketplace_tables(spark, _database_for(location), f"{location}/tables")


def load_job(
    spark: SparkSession, source: str, location: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Create the tables if absent and load one batch of raw files into them, once."""
    location = location or job_folder(spark, "load_marketplace_tables")
    database = _database_for(location)
    create_marketplace_tables(spark, database, f"{location}/tables")
    return load_marketplace_tables(spark, source, f"{location}/tables", batch_id, database)


def quarantine_job(
    spark: SparkSession, source: str, location: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Load one batch, setting rows that break key or length rules aside in a quarantine."""
    location = location or job_folder(spark, "validate_and_quarantine_load")
    return validate_and_quarantine_load(spark, source, f"{location}/tables", batch_id)


def marketplace_report(
    spark: SparkSession, source: str, location: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Create the tables, load the batch once, run the nineteen analyses over the loaded
    tables and write each result in full as a new version of ``<location>/results/<analysis>``.

    Returns ``analysis_name`` and ``rows_written`` (counted from the written output).
    Rerunning the same batch loads nothing twice and replaces every output for
    :func:`read_result`; the files of earlier versions stay.
    """
    location = location or job_folder(spark, "marketplace_report")
    load_job(spark, source, location, batch_id)
    tables = loaded_tables(spark, f"{location}/tables")
    # Spark reads a kept result wherever an analysis contains the same plan.
    shared = [df.persist(StorageLevel.DISK_ONLY) for df in shared_results(tables)]
    written = []
    try:
        for name, analysis in REPORT_ANALYSES.items():
            written.append((name, versions.publish(analysis(tables), f"{location}/results/{name}").count()))
    finally:
        for df in shared:
            df.unpersist()
    return spark.createDataFrame(written, "analysis_name string, rows_written bigint")


def read_result(spark: SparkSession, location: str, analysis: str) -> DataFrame:
    """One analysis as the last report under ``location`` wrote it."""
    found = versions.committed(spark, f"{location}/results/{analysis}")
    if not found:
        raise ValueError(f"no report under {location} has written {analysis}")
    return spark.read.parquet(found[max(found)])
