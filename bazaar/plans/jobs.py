"""One job per analysis: read the six table files from a folder, return the result.

Each job takes a ``SparkSession`` and the folder that holds ``<table>.parquet`` files and
returns the lazy result DataFrame with the analysis's default parameters. Callers that
already hold DataFrames (catalog tables, other formats) call the analyses in
``bazaar.operators`` directly with a :class:`~bazaar.sources.tables.Tables` bundle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import (
    approx,
    baskets,
    customers,
    delivery,
    facts,
    learning,
    payments,
    products,
    quality,
    restatements,
    sellers,
    snapshots,
    trends,
)
from bazaar.functions import versions
from bazaar.functions.workspace import job_folder, new_run_folder
from bazaar.sources.tables import Tables, load_tables, read_order_updates


def _over_tables(analysis: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job of an analysis that needs nothing but the tables."""

    def job(spark: SparkSession, source: str) -> DataFrame:
        return analysis(load_tables(spark, source))

    job.__name__ = job.__qualname__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


avg_payment_by_type = _over_tables(payments.avg_payment_by_type)
order_share_by_payment_type = _over_tables(payments.order_share_by_payment_type)
products_in_price_band = _over_tables(products.products_in_price_band)
top_sales_months = _over_tables(trends.top_sales_months)
category_price_spread = _over_tables(products.category_price_spread)
payment_stddev_by_type = _over_tables(payments.payment_stddev_by_type)
incomplete_product_categories = _over_tables(quality.incomplete_product_categories)
payment_mix_by_order_value = _over_tables(payments.payment_mix_by_order_value)
category_price_stats = _over_tables(products.category_price_stats)
repeat_customers = _over_tables(customers.repeat_customers)
customer_loyalty_segments = _over_tables(customers.customer_loyalty_segments)
store_customer_types = _over_tables(customers.store_customer_types)
top_revenue_categories = _over_tables(products.top_revenue_categories)
seasonal_sales = _over_tables(trends.seasonal_sales)
above_average_products = _over_tables(products.above_average_products)
monthly_revenue = _over_tables(trends.monthly_revenue)
purchase_frequency_segments = _over_tables(customers.purchase_frequency_segments)
top_customers_by_avg_value = _over_tables(customers.top_customers_by_avg_value)
cumulative_product_sales = _over_tables(trends.cumulative_product_sales)
monthly_growth_by_payment_type = _over_tables(trends.monthly_growth_by_payment_type)
monthly_revenue_all_years = _over_tables(trends.monthly_revenue_all_years)
monthly_revenue_growth = _over_tables(trends.monthly_revenue_growth)
year_over_year_monthly_revenue = _over_tables(trends.year_over_year_monthly_revenue)
revenue_rollup_by_year_month = _over_tables(trends.revenue_rollup_by_year_month)
category_monthly_revenue = _over_tables(trends.category_monthly_revenue)
product_lifetime_running_sales = _over_tables(trends.product_lifetime_running_sales)
seller_revenue_ranking = _over_tables(sellers.seller_revenue_ranking)
top_customers_by_order_value = _over_tables(customers.top_customers_by_order_value)
customer_lifetime_summary = _over_tables(customers.customer_lifetime_summary)
person_repeat_customers = _over_tables(customers.person_repeat_customers)
order_payment_reconciliation = _over_tables(payments.order_payment_reconciliation)
payment_installments_by_type = _over_tables(payments.payment_installments_by_type)
delivery_delay_by_month = _over_tables(trends.delivery_delay_by_month)
accounts_without_orders = _over_tables(customers.accounts_without_orders)
zip_prefix_revenue = _over_tables(customers.zip_prefix_revenue)
local_seller_share = _over_tables(sellers.local_seller_share)
seller_delivery_performance = _over_tables(sellers.seller_delivery_performance)
freight_ratio_by_category = _over_tables(products.freight_ratio_by_category)
first_purchase_cohorts = _over_tables(customers.first_purchase_cohorts)
top_products_per_category = _over_tables(products.top_products_per_category)
order_status_by_month = _over_tables(trends.order_status_by_month)
daily_revenue_moving_average = _over_tables(trends.daily_revenue_moving_average)
seller_monthly_growth = _over_tables(sellers.seller_monthly_growth)
canonical_category_names = _over_tables(products.canonical_category_names)
audit_type_violations = _over_tables(quality.audit_type_violations)
audit_key_violations = _over_tables(quality.audit_key_violations)
audit_orphan_references = _over_tables(quality.audit_orphan_references)
audit_repeated_rows = _over_tables(quality.audit_repeated_rows)
approx_distinct_customers_by_month = _over_tables(approx.approx_distinct_customers_by_month)
approx_distinct_buyers_by_category = _over_tables(approx.approx_distinct_buyers_by_category)
approx_order_share_by_payment_type = _over_tables(approx.approx_order_share_by_payment_type)
approx_order_value_quantiles = _over_tables(approx.approx_order_value_quantiles)
approx_category_price_quantiles = _over_tables(approx.approx_category_price_quantiles)
approx_top_products = _over_tables(approx.approx_top_products)
products_bought_together = _over_tables(baskets.products_bought_together)
repeat_purchase_propensity = _over_tables(learning.repeat_purchase_propensity)
customer_rfm_segments = _over_tables(learning.customer_rfm_segments)
category_revenue_forecast = _over_tables(learning.category_revenue_forecast)
order_fulfilment_funnel = _over_tables(trends.order_fulfilment_funnel)
category_revenue_share = _over_tables(products.category_revenue_share)


def delivery_days_regression(spark: SparkSession, source: str) -> DataFrame:
    """Predicted delivery days of orders bought from June 2018 on.

    The fitted model is saved in a new run folder of the session's checkpoint folder.
    """
    model_path = new_run_folder(spark, "delivery_days_model")
    return learning.delivery_days_regression(load_tables(spark, source), model_path)


def late_delivery_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Probability of late delivery for orders bought from June 2018 on."""
    model_path = new_run_folder(spark, "late_delivery_model")
    return learning.late_delivery_classifier(load_tables(spark, source), model_path)


def merge_order_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Merge the orders of ``source`` and all later exports of ``order_updates`` into the
    current-orders table, one row per order with its most advanced snapshot."""
    arrived = snapshots.order_snapshots(load_tables(spark, source).shop_orders, read_order_updates(spark, source))
    return snapshots.merge_into(spark, job_folder(spark, "current_orders"), arrived).drop("exported_at")


def _over_exports(analysis: Callable[[Tables, DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job of an analysis that also needs the later exports of order rows."""

    def job(spark: SparkSession, source: str) -> DataFrame:
        return analysis(load_tables(spark, source), read_order_updates(spark, source))

    job.__name__ = job.__qualname__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


restated_monthly_revenue = _over_exports(restatements.restated_monthly_revenue)
price_change_since_last_sale = _over_exports(facts.price_change_since_last_sale)
orders_in_transit_by_day = _over_exports(delivery.orders_in_transit_by_day)
delivery_time_survival = _over_exports(delivery.delivery_time_survival)
profile_marketplace_tables = _over_exports(quality.profile_marketplace_tables)


def build_order_line_facts(spark: SparkSession, source: str) -> DataFrame:
    """Write the cleaned order lines as a new version of the facts table and return its rows."""
    lines = facts.order_line_facts(load_tables(spark, source), read_order_updates(spark, source))
    return versions.publish(lines, job_folder(spark, "order_line_facts"))


def incremental_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Apply every export that is not yet applied to the stored monthly revenue and return what
    each one changed."""
    table = job_folder(spark, "monthly_revenue")
    return restatements.apply_revenue_changes(load_tables(spark, source), read_order_updates(spark, source), table)


def build_order_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Bring the stored history of order statuses up to the newest export and return it."""
    table = job_folder(spark, "order_status_history")
    return restatements.extend_status_history(load_tables(spark, source), read_order_updates(spark, source), table)


def approx_lost_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Store one summary of buyers per quarter and estimate losses between any two quarters."""
    summaries = versions.publish(approx.quarterly_buyers(load_tables(spark, source)), job_folder(spark, "quarterly_buyers"))
    return approx.lost_accounts(summaries)
