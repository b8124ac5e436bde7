"""Order lines with everything known about them, and prices from sale to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.common import gross, is_live, month_start
from bazaar.operators.snapshots import merge_order_snapshots
from bazaar.sources.tables import Tables


def _one_row_per_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Each attribute's smallest non-null value per id."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*(F.min(c).alias(c) for c in columns))


def order_line_facts(t: Tables, updates: DataFrame) -> DataFrame:
    """One row per distinct order line with its current order, account, product and seller.

    Lines without a match keep null attributes. ``is_live`` is false for a line without an order.
    Accounts join their orders before the lines do, so the largest table is joined once per key.
    """
    orders = merge_order_snapshots(t.shop_orders, updates).select("order_id", "order_status", "order_purchase_timestamp", "customer_id")
    accounts = _one_row_per_id(t.customers, "customer_id", "customer_unique_id", "customer_zip_code_prefix")
    products = _one_row_per_id(t.products, "product_id", "product_category_name")
    sellers = _one_row_per_id(t.sellers, "seller_id", "seller_zip_code_prefix")
    lines = t.order_items.distinct().join(orders.join(accounts, "customer_id", "left"), "order_id", "left")
    return lines.join(products, "product_id", "left").join(sellers, "seller_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        gross().alias("gross_value"),
        "order_status",
        F.coalesce(is_live(), F.lit(False)).alias("is_live"),
        "order_purchase_timestamp",
        month_start("order_purchase_timestamp").alias("sale_month"),
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "product_category_name",
        "seller_zip_code_prefix",
    )


def price_change_since_last_sale(t: Tables, updates: DataFrame) -> DataFrame:
    """Each product's price at every time it sold, and at the time before.

    Sales of live orders at the same moment count as one, at the highest price. The time before
    is looked up within the month; only a month's first sale asks for the last one of an earlier
    month, so a very popular product is spread over as many tasks as it has months.
    """
    bought = F.col("order_purchase_timestamp")
    orders = merge_order_snapshots(t.shop_orders, updates).filter(is_live() & bought.isNotNull()).select("order_id", bought.alias("sold_at"))
    items = t.order_items.filter("product_id is not null and price is not null").groupBy("order_id", "product_id").agg(F.max("price").alias("price"))
    sales = items.join(orders, "order_id").groupBy("product_id", "sold_at").agg(F.max("price").alias("price"))

    sale = F.struct("sold_at", "price")
    within = Window.partitionBy("product_id", "month").orderBy("sold_at")
    dated = sales.withColumn("month", month_start("sold_at")).withColumn("previous", F.lag(sale).over(within))
    monthly = sales.groupBy("product_id", month_start("sold_at").alias("month")).agg(F.max(sale).alias("last"))
    earlier = monthly.select("product_id", "month", F.lag("last").over(Window.partitionBy("product_id").orderBy("month")).alias("earlier"))
    previous = F.coalesce("previous", "earlier")
    return dated.join(earlier, ["product_id", "month"]).select(
        "product_id",
        "sold_at",
        "price",
        previous["sold_at"].alias("previous_sold_at"),
        previous["price"].alias("previous_price"),
        (F.col("price") - previous["price"]).alias("price_change"),
    )
