"""Pricing and category performance.

Order lines are first reduced per product, which both shrinks the join with the catalogue
and absorbs hot products: a partial aggregate runs before the shuffle, so a product that
holds several percent of all lines sends one row per task rather than all its lines. A
repeated catalogue row then multiplies that product's totals, exactly as joining every line
to every catalogue row would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.common import (
    gross,
    is_live,
    money_literal,
    round_mean,
    round_money,
    round_ratio,
)
from bazaar.sources.tables import Tables


def live_order_counts(shop_orders: DataFrame) -> DataFrame:
    """``order_id`` and ``n``, the number of live ``shop_orders`` rows with that id.

    Joining lines to this instead of to the raw rows gives the same weighted sums (each
    line counts once per live order row) while keeping the order side unique per key.
    """
    return (
        shop_orders.filter(is_live())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def live_product_totals(t: Tables) -> DataFrame:
    """Per ``product_id`` (null is a group) over lines of live orders.

    Columns: ``product_id``, ``lines`` (joined rows), ``revenue`` (gross sum skipping null
    terms), ``price_total`` and ``freight_total`` (sums of non-null values).
    """
    n = F.col("n")
    return (
        t.order_items.join(live_order_counts(t.shop_orders), "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(n).alias("lines"),
            F.sum(gross() * n).alias("revenue"),
            F.sum(F.col("price") * n).alias("price_total"),
            F.sum(F.col("freight_value") * n).alias("freight_total"),
        )
    )


def _categories(t: Tables) -> DataFrame:
    return t.products.select("product_id", "product_category_name")


def products_in_price_band(
    t: Tables, keyword: str = "smart", low: float = 100, high: float = 500
) -> DataFrame:
    """Highest sale price inside ``[low, high]`` per product of a keyword category.

    The category must contain ``keyword`` as a substring, ignoring case; any order status
    counts. A product sold at 450 and 600 shows 450. Ordered by price descending.
    """
    in_band = (
        t.order_items.filter(F.col("price").between(money_literal(low), money_literal(high)))
        .groupBy("product_id")
        .agg(F.max("price").alias("price"))
    )
    matching = t.products.filter(
        F.lower("product_category_name").contains(F.lower(F.lit(keyword)))
    ).select("product_id")
    return in_band.join(matching, "product_id", "left_semi").orderBy(
        F.desc_nulls_first("price"), F.asc_nulls_last("product_id")
    )


PRODUCTS_IN_PRICE_BAND_SQL = """
SELECT oi.product_id, max(oi.price) AS price
FROM order_items oi
WHERE oi.price BETWEEN 100 AND 500
  AND oi.product_id IN (SELECT product_id FROM products
                        WHERE product_category_name ILIKE '%smart%')
GROUP BY oi.product_id
ORDER BY price DESC, product_id
"""


def product_price_stats(t: Tables) -> DataFrame:
    """Lowest and highest price, price sum and number of priced lines per ``product_id``."""
    return t.order_items.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def category_price_spread(t: Tables, min_spread: float = 500) -> DataFrame:
    """Categories whose highest and lowest item prices differ by more than ``min_spread``.

    The null category is left out; other names are groups as stored. Ordered by the
    spread descending.
    """
    spread = (F.max("max_price") - F.min("min_price")).cast("decimal(38,2)")
    return (
        product_price_stats(t)
        .join(_categories(t).filter(F.col("product_category_name").isNotNull()), "product_id")
        .groupBy("product_category_name")
        .agg(spread.alias("price_difference"))
        .filter(F.col("price_difference") > money_literal(min_spread))
        .orderBy(F.desc_nulls_first("price_difference"), F.asc_nulls_last("product_category_name"))
    )


def category_price_stats(t: Tables) -> DataFrame:
    """Lowest, highest and mean item price per category, the null category included.

    Every joined row counts, so a repeated catalogue row counts its product's lines
    twice. The mean is exact and rounded once to 2 decimals. Ordered by mean descending.
    """
    return (
        product_price_stats(t)
        .join(_categories(t), "product_id")
        .groupBy("product_category_name")
        .agg(
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            round_mean(F.sum("price_sum"), F.sum("price_count"), 2).alias("avg_price"),
        )
        .orderBy(F.desc_nulls_first("avg_price"), F.asc_nulls_last("product_category_name"))
    )


CATEGORY_PRICE_STATS_SQL = """
SELECT product_category_name, min_price, max_price,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS avg_price
FROM (SELECT p.product_category_name,
             min(oi.price) AS min_price, max(oi.price) AS max_price,
             CAST(sum(oi.price) * 100 AS HUGEINT) AS n,
             CAST(NULLIF(count(oi.price), 0) AS HUGEINT) AS d
      FROM order_items oi JOIN products p ON oi.product_id = p.product_id
      GROUP BY p.product_category_name)
ORDER BY avg_price DESC NULLS FIRST, product_category_name
"""


def top_revenue_categories(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` categories with the highest live gross revenue, rounded to whole units.

    The null category competes as a group. Ties on the rounded total are broken by the
    category name, null last. ``orderBy().limit()`` plans as a per-task top-k followed
    by one small merge, so no task sees every category.
    """
    return (
        live_product_totals(t)
        .join(_categories(t), "product_id")
        .groupBy("product_category_name")
        .agg(round_money(F.sum("revenue"), 0).alias("total_revenue"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("product_category_name"))
        .limit(n)
    )


def above_average_products(t: Tables) -> DataFrame:
    """Products whose live units exceed the mean over products that sold.

    Each line is one unit. The comparison ``units * products > all units`` is exact. The
    two totals are scalar subqueries over the per-product counts, computed once.
    """
    units = (
        t.order_items.join(live_order_counts(t.shop_orders), "order_id")
        .groupBy("product_id")
        .agg(F.sum("n").alias("total_quantity_sold"))
    )
    all_units = units.agg(F.sum("total_quantity_sold")).scalar()
    products = units.agg(F.count(F.lit(1))).scalar()
    return (
        units.filter(F.col("total_quantity_sold") * products > all_units)
        .select("product_id", F.col("total_quantity_sold").cast("bigint"))
        .orderBy(F.desc_nulls_first("total_quantity_sold"), F.asc_nulls_last("product_id"))
    )


def freight_ratio_by_category(t: Tables) -> DataFrame:
    """Price and freight totals of live lines per category, and freight as a share of price.

    ``freight_ratio`` is rounded once to 4 decimals; it is null when either total is null
    or the price total is zero.
    """
    per_category = (
        live_product_totals(t)
        .join(_categories(t), "product_id")
        .groupBy("product_category_name")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("price_total").cast("decimal(38,2)").alias("total_price"),
            F.sum("freight_total").cast("decimal(38,2)").alias("total_freight"),
        )
    )
    return per_category.withColumn(
        "freight_ratio", round_ratio(F.col("total_freight"), F.col("total_price"), 4)
    )


FREIGHT_RATIO_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT p.product_category_name, count(*) AS lines,
         CAST(sum(oi.price) AS DECIMAL(38,2)) AS total_price,
         CAST(sum(oi.freight_value) AS DECIMAL(38,2)) AS total_freight
  FROM order_items oi
  JOIN shop_orders o ON oi.order_id = o.order_id
  JOIN products p ON oi.product_id = p.product_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY p.product_category_name
)
SELECT product_category_name, lines, total_price, total_freight,
       CASE WHEN total_price <> 0 THEN CAST(CAST(
         sign(n) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) * sign(d) AS DECIMAL(38,0)) * 0.0001
         AS DECIMAL(38,4)) END AS freight_ratio
FROM (SELECT *, CAST(total_freight * 100 AS HUGEINT) * 10000 AS n,
             CAST(total_price * 100 AS HUGEINT) AS d FROM c)
"""


def top_products_per_category(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest live gross revenue within each category.

    ``rank_in_category`` has gaps after ties and every product tied at the cut is kept.
    A rank filter over a window lets Spark limit each task's rows per category before the
    shuffle, so a category with very many products never reaches one task whole.
    """
    per_product = (
        live_product_totals(t)
        .join(_categories(t), "product_id")
        .groupBy("product_category_name", "product_id")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
    )
    w = Window.partitionBy("product_category_name").orderBy(F.desc_nulls_last("total_revenue"))
    return per_product.withColumn("rank_in_category", F.rank().over(w)).filter(
        F.col("rank_in_category") <= n
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT product_category_name, product_id, total_revenue,
         CAST(rank() OVER (PARTITION BY product_category_name
                           ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_in_category
  FROM (SELECT p.product_category_name, oi.product_id,
               CAST(sum(oi.price + oi.freight_value) AS DECIMAL(38,2)) AS total_revenue
        FROM order_items oi
        JOIN shop_orders o ON oi.order_id = o.order_id
        JOIN products p ON oi.product_id = p.product_id
        WHERE o.order_status NOT IN ('canceled', 'unavailable')
        GROUP BY p.product_category_name, oi.product_id))
WHERE rank_in_category <= 3
"""


# Outer white space stripped from a category name: spaces, tabs and line breaks.
OUTER_WHITESPACE = r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$"


def nfc(text: F.Column) -> F.Column:
    """Unicode NFC form of a string column (null stays null).

    Spark has no normalisation function, so this calls the ICU normaliser that ships
    with Spark through ``java_method``; it runs in the JVM, with no Python worker.
    """
    composed = F.call_function(
        "java_method",
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        text,
        F.lit(False),
    )
    return F.when(text.isNotNull(), composed)


def canonical_name(raw: F.Column) -> F.Column:
    """NFC form, outer white space removed, lower-cased; an empty result becomes null."""
    name = F.lower(F.regexp_replace(nfc(raw), OUTER_WHITESPACE, ""))
    return F.when(name != "", name)


def canonical_category_names(t: Tables) -> DataFrame:
    """Group raw category spellings that differ only in case, outer white space or Unicode
    composition.

    One row per distinct raw name, null included: ``raw_name``, ``canonical_name`` and
    ``products`` (distinct product ids). Names are reduced to one row each before they
    are normalised.
    """
    return (
        t.products.groupBy(F.col("product_category_name").alias("raw_name"))
        .agg(F.count_distinct("product_id").alias("products"))
        .select("raw_name", canonical_name(F.col("raw_name")).alias("canonical_name"), "products")
    )


def category_revenue_share(t: Tables) -> DataFrame:
    """Each category's live gross revenue and its share of all live gross revenue.

    ``share_pct`` is ``100 * category total / grand total`` rounded once to 2 decimals,
    halves away from zero; the grand total is a scalar subquery. The null category is a
    group, and every joined row counts, as in :func:`top_revenue_categories`.
    """
    per_category = (
        live_product_totals(t)
        .join(_categories(t), "product_id")
        .groupBy("product_category_name")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
    )
    all_revenue = per_category.agg(F.sum("total_revenue")).scalar()
    return per_category.withColumn("all_revenue", all_revenue).select(
        "product_category_name",
        "total_revenue",
        round_ratio(F.col("total_revenue") * 100, F.col("all_revenue"), 2).alias("share_pct"),
    )


CATEGORY_REVENUE_SHARE_SQL = """
WITH c AS (
  SELECT p.product_category_name,
         CAST(sum(oi.price + oi.freight_value) AS DECIMAL(38,2)) AS total_revenue
  FROM order_items oi
  JOIN shop_orders o ON oi.order_id = o.order_id
  JOIN products p ON oi.product_id = p.product_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY p.product_category_name
), q AS (
  SELECT *, CAST(total_revenue * 100 AS HUGEINT) * 100 * 100 AS n,
         (SELECT CAST(sum(total_revenue) * 100 AS HUGEINT) FROM c) AS d
  FROM c
)
SELECT product_category_name, total_revenue,
       CASE WHEN d <> 0 THEN CAST(CAST(
         sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
         AS DECIMAL(38,2)) END AS share_pct
FROM q
"""
