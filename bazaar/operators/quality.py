"""Data-quality audits in place of insert-time constraints.

The declared schema carries length limits and primary keys that raw exports never
enforce. These audits report what breaks them, and what does not link up, without
changing or removing any row. Each table is scanned once per audit: all columns of a
table are checked inside one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.sources.schema import PRIMARY_KEYS, string_columns, string_limit
from bazaar.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def length_violations(df: DataFrame, table: str) -> DataFrame:
    """``table_name``, ``column_name``, ``rule`` and ``n_rows`` for every string column of
    ``table``: the rows whose value has more characters than the declared limit.

    Characters are Unicode code points, spaces and tabs included; nulls never violate.
    """
    columns = string_columns(table)
    counts = df.agg(
        *[
            F.count_if(F.length(c) > string_limit(table, c)).alias(c)
            for c in columns
        ]
    )
    stacked = counts.unpivot([], columns, "column_name", "n_rows")
    return stacked.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit("max_length").alias("rule"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def audit_type_violations(t: Tables) -> DataFrame:
    """Length-limit violations of every string column of the six tables (13 rows)."""
    return _union([length_violations(df, name) for name, df in t.items()])


AUDIT_TYPE_VIOLATIONS_SQL = """
SELECT table_name, column_name, 'max_length' AS rule, n_rows FROM (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name,
         count(*) FILTER (WHERE length(customer_id) > 100) AS n_rows FROM customers
  UNION ALL SELECT 'customers', 'customer_unique_id',
         count(*) FILTER (WHERE length(customer_unique_id) > 100) FROM customers
  UNION ALL SELECT 'shop_orders', 'order_id',
         count(*) FILTER (WHERE length(order_id) > 100) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id',
         count(*) FILTER (WHERE length(customer_id) > 100) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_status',
         count(*) FILTER (WHERE length(order_status) > 50) FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_id',
         count(*) FILTER (WHERE length(order_id) > 100) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id',
         count(*) FILTER (WHERE length(product_id) > 100) FROM order_items
  UNION ALL SELECT 'order_items', 'seller_id',
         count(*) FILTER (WHERE length(seller_id) > 100) FROM order_items
  UNION ALL SELECT 'payments', 'order_id',
         count(*) FILTER (WHERE length(order_id) > 100) FROM payments
  UNION ALL SELECT 'payments', 'payment_type',
         count(*) FILTER (WHERE length(payment_type) > 50) FROM payments
  UNION ALL SELECT 'products', 'product_id',
         count(*) FILTER (WHERE length(product_id) > 100) FROM products
  UNION ALL SELECT 'products', 'product_category_name',
         count(*) FILTER (WHERE length(product_category_name) > 100) FROM products
  UNION ALL SELECT 'sellers', 'seller_id',
         count(*) FILTER (WHERE length(seller_id) > 100) FROM sellers)
"""


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values of ``table`` that are null or carried by two or more rows, as stored."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col(key).isNull() | (F.col("n_rows") >= 2)).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("key_value"),
        "n_rows",
    )


def audit_key_violations(t: Tables) -> DataFrame:
    """Null or repeated primary-key values of the four keyed tables.

    ``payments`` and ``order_items`` declare no key and give no rows. Keys compare
    exactly as stored, and exact copies of a row count as repeats.
    """
    tables = dict(t.items())
    return _union(
        [key_violations(tables[name], name, key) for name, key in PRIMARY_KEYS.items()]
    )


AUDIT_KEY_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS n_rows
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'shop_orders', order_id, count(*) FROM shop_orders
GROUP BY order_id HAVING order_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'sellers', seller_id, count(*) FROM sellers
GROUP BY seller_id HAVING seller_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'products', product_id, count(*) FROM products
GROUP BY product_id HAVING product_id IS NULL OR count(*) >= 2
"""


def _rows_per_key(key: str, **sources: DataFrame) -> DataFrame:
    """How many rows each source has per value of ``key``, in one shuffle.

    Rows are counted before the shuffle, so a key with many rows is one row per task.
    """
    marked = [
        df.select(key, *[F.lit(int(name == source)).alias(source) for source in sources])
        for name, df in sources.items()
    ]
    return _union(marked).groupBy(key).agg(*[F.sum(source).alias(source) for source in sources])


def _totals(counts: DataFrame, **checks: Column) -> DataFrame:
    """``check_name`` and ``n_rows``: the sum of each check's column."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in checks.items()]
    return counts.agg(*sums).unpivot([], list(checks), "check_name", "n_rows")


def audit_orphan_references(t: Tables) -> DataFrame:
    """Rows whose reference finds no parent, and parents without children (8 checks).

    Row checks count repeated rows each time; the three ``*_without_*`` checks count
    distinct non-null ids. Matching is exact. Parents and children are counted per id side
    by side, so no table is joined. A null order or seller reference has no parent; a null
    customer or product reference is not checked.
    """

    def ids_without(key: str, parent: str, child: str) -> Column:
        return F.when(F.col(key).isNotNull() & (F.col(parent) > 0) & (F.col(child) == 0), 1)

    def rows_without(key: str, child: str, parent: str) -> Column:
        return F.when(F.col(key).isNull() | (F.col(parent) == 0), F.col(child))

    by_order = _rows_per_key("order_id", orders=t.shop_orders, items=t.order_items, payments=t.payments)
    by_customer = _rows_per_key("customer_id", customers=t.customers, orders=t.shop_orders)
    by_product = _rows_per_key("product_id", products=t.products, items=t.order_items)
    by_seller = _rows_per_key("seller_id", sellers=t.sellers, items=t.order_items)
    return _union(
        [
            _totals(
                by_customer.filter("customer_id IS NOT NULL"),
                orders_unknown_customer=rows_without("customer_id", "orders", "customers"),
                customers_without_orders=ids_without("customer_id", "customers", "orders"),
            ),
            _totals(
                by_order,
                items_unknown_order=rows_without("order_id", "items", "orders"),
                payments_unknown_order=rows_without("order_id", "payments", "orders"),
                orders_without_items=ids_without("order_id", "orders", "items"),
                orders_without_payments=ids_without("order_id", "orders", "payments"),
            ),
            _totals(
                by_product.filter("product_id IS NOT NULL"),
                items_unknown_product=rows_without("product_id", "items", "products"),
            ),
            _totals(by_seller, items_unknown_seller=rows_without("seller_id", "items", "sellers")),
        ]
    )


AUDIT_ORPHAN_REFERENCES_SQL = """
SELECT 'orders_unknown_customer' AS check_name, count(*) AS n_rows FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'items_unknown_order', count(*) FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'items_unknown_product', count(*) FROM order_items i
WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'items_unknown_seller', count(*) FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'payments_unknown_order', count(*) FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'orders_without_items', count(DISTINCT o.order_id) FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'orders_without_payments', count(DISTINCT o.order_id) FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
UNION ALL SELECT 'customers_without_orders', count(DISTINCT c.customer_id) FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """``n_rows``, ``n_distinct`` (nulls equal to nulls) and ``n_extra_copies`` of a table."""
    copies = df.groupBy(df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return copies.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).select(
        F.lit(table).alias("table_name"),
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_extra_copies"),
    )


def audit_repeated_rows(t: Tables) -> DataFrame:
    """Rows that are exact copies of an earlier row, per table (6 rows). Reports only."""
    return _union([repeated_rows(df, name) for name, df in t.items()])


_REPEATED_COUNTS_SQL = """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_distinct
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'products', (SELECT count(*) FROM products),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))
"""

AUDIT_REPEATED_ROWS_SQL = f"""
SELECT table_name, n_rows, n_distinct, n_rows - n_distinct AS n_extra_copies
FROM ({_REPEATED_COUNTS_SQL})
"""


def incomplete_product_categories(t: Tables) -> DataFrame:
    """Products whose category is null or one character long once outer spaces
    (U+0020 only) are trimmed; empty or all-space names are not flagged.

    Every products row is kept as it occurs. Ordered by category, nulls last.
    """
    c = F.col("product_category_name")
    flagged = c.isNull() | (F.length(F.btrim(c, F.lit(" "))) == 1)
    return (
        t.products.filter(flagged)
        .select("product_id", "product_category_name")
        .orderBy(F.asc_nulls_last("product_category_name"), F.asc_nulls_last("product_id"))
    )


INCOMPLETE_PRODUCT_CATEGORIES_SQL = """
SELECT product_id, product_category_name FROM products
WHERE product_category_name IS NULL OR length(trim(product_category_name, ' ')) = 1
ORDER BY product_category_name NULLS LAST, product_id
"""


def column_profiles(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, exact distinct values and extremes of every column, from one scan.

    Each column is first reduced to its distinct values with their number of rows. Counts alone
    are kept while doing so, so that Spark hashes the rows instead of sorting them all.
    """
    values = df.groupingSets([[df[c]] for c in df.columns], *df.columns).agg(
        F.grouping(df.columns[0]).alias("_other_column"), F.count("*").alias("_rows")
    )
    n_rows = F.coalesce(F.sum(F.when(F.col("_other_column") == 0, F.col("_rows"))), F.lit(0))

    def profile(c: str) -> Column:
        """Of the values of ``c``, which is null in the rows of the other columns."""
        n_filled = F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("_rows"))), F.lit(0))
        return F.struct(
            F.lit(c).alias("column_name"),
            (n_rows - n_filled).alias("n_nulls"),
            F.count(c).alias("n_distinct"),
            F.min(c).cast("string").alias("min_value"),
            F.max(c).cast("string").alias("max_value"),
        )

    profiles = values.agg(n_rows.alias("n_rows"), F.array(*map(profile, df.columns)).alias("columns"))
    rows = profiles.select(F.lit(table).alias("table_name"), "n_rows", F.explode("columns").alias("c"))
    return rows.select("table_name", "c.column_name", "n_rows", "c.n_nulls", "c.n_distinct", "c.min_value", "c.max_value")


def profile_marketplace_tables(t: Tables, updates: DataFrame) -> DataFrame:
    """Profile every column of the six tables and of the later order exports.

    Text compares by code point, numbers and times by value; extremes are written as text. An
    empty table has its columns listed with zero counts.
    """
    return _union([column_profiles(df, name) for name, df in [*t.items(), ("order_updates", updates)]])
