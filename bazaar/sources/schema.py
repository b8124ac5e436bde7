"""Declared schemas of the six marketplace tables.

Columns are in declared order. Money is ``decimal(18,2)`` (whole cents) and every time
is a zone-free ``timestamp_ntz``. The spelling ``lenght`` in two product columns is the
one existing exports use; it is kept so that such files load unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", MONEY),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_lenght", T.IntegerType()),
        T.StructField("product_description_lenght", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.IntegerType()),
        T.StructField("product_length_cm", T.IntegerType()),
        T.StructField("product_height_cm", T.IntegerType()),
        T.StructField("product_width_cm", T.IntegerType()),
    ]
)

SELLERS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code_prefix", T.IntegerType()),
    ]
)

# Table name -> declared schema, in declaration order.
SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "payments": PAYMENTS,
    "sellers": SELLERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
}

TABLE_NAMES = tuple(SCHEMAS)

# Declared primary keys. payments and order_items declare none.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "shop_orders": "order_id",
    "sellers": "seller_id",
    "products": "product_id",
}

# A later export of order rows: the columns of shop_orders and when the export was made.
ORDER_UPDATES = T.StructType([*SHOP_ORDERS.fields, T.StructField("exported_at", T.TimestampNTZType())])

# Declared character limits of the text columns: VARCHAR(50) for the two code columns,
# VARCHAR(100) for every other string column.
DEFAULT_STRING_LIMIT = 100
STRING_LIMITS: dict[tuple[str, str], int] = {
    ("shop_orders", "order_status"): 50,
    ("payments", "payment_type"): 50,
}


def string_columns(table: str) -> list[str]:
    """Names of the string columns of a table, in declared order."""
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]


def string_limit(table: str, column: str) -> int:
    """Declared maximum number of characters of a string column."""
    return STRING_LIMITS.get((table, column), DEFAULT_STRING_LIMIT)


def ddl(table: str) -> str:
    """Column list of a table as a DDL string, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
