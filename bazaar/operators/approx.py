"""Approximate answers for very large tables, with bounded memory per group.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). A sketch is merged from
per-task partial sketches, so a group's memory is fixed by the sketch size however many
rows it has. Small sets stay in the sketch's exact coupon mode. With ``lg_k = 14`` the
relative standard error is about 0.8%. Quantiles use ``percentile_approx`` with a rank
error of at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.common import is_defined_payment, month_start
from bazaar.operators.lines import live_orders, order_line_totals
from bazaar.operators.products import live_order_counts
from bazaar.sources.tables import Tables

SKETCH_LG_K = 14
BUYERS_LG_K = 15
QUANTILE_ACCURACY = 10_000
# Supports are compared in integer parts per million.
SUPPORT_SCALE = 1_000_000


def _estimate(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_customers_by_month(t: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct accounts buying in each purchase month, any status."""
    ts = F.col("order_purchase_timestamp")
    return (
        t.shop_orders.filter(F.col("customer_id").isNotNull() & ts.isNotNull())
        .groupBy(month_start(ts).alias("sale_month"))
        .agg(_estimate("customer_id", lg_k).alias("customers_estimate"))
    )


def approx_distinct_buyers_by_category(t: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buying accounts per category over live orders."""
    buyers = (
        live_orders(t.shop_orders)
        .filter(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
    )
    return (
        t.order_items.select("order_id", "product_id")
        .join(buyers, "order_id")
        .join(t.products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(_estimate("customer_id", lg_k).alias("buyers_estimate"))
    )


def approx_order_share_by_payment_type(t: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated percentage of paid orders per defined payment type, unrounded.

    Per-type sketches are unioned for the all-types denominator, so the payments are
    read and sketched once.
    """
    pairs = (
        t.payments.filter(is_defined_payment())
        .select("payment_type", "order_id")
        .join(t.shop_orders.select("order_id"), "order_id", "left_semi")
    )
    sketches = pairs.groupBy("payment_type").agg(F.hll_sketch_agg("order_id", lg_k).alias("sk"))
    all_orders = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sk"))).scalar()
    return sketches.select(
        "payment_type",
        (F.hll_sketch_estimate("sk") * 100.0 / all_orders).alias("percentage_orders"),
    )


def approx_order_value_quantiles(
    t: Tables,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of order value over orders with at least one live row.

    Order value is the gross sum of the order's lines; orders without a value are left
    out. One row per quantile.
    """
    live_ids = live_orders(t.shop_orders).select("order_id")
    values = (
        order_line_totals(t.order_items)
        .filter(F.col("order_gross").isNotNull())
        .join(live_ids, "order_id", "left_semi")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    picked = values.agg(
        F.percentile_approx(F.col("order_gross").cast("double"), qs, accuracy).alias("v")
    )
    return picked.select(
        F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("order_value"))).alias("z")
    ).select(
        F.col("z.quantile").alias("quantile"), F.col("z.order_value").cast("double").alias("order_value")
    )


def approx_category_price_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of item price per category.

    Every joined row with a price counts. Groups of at most 100 prices get the exact
    smallest price with at least the quantile share of prices at or below it.
    """
    q = F.percentile_approx(
        F.col("price").cast("double"), F.array(F.lit(0.5), F.lit(0.9)), accuracy
    )
    return (
        t.order_items.filter(F.col("price").isNotNull())
        .select("product_id", "price")
        .join(t.products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(q.alias("q"))
        .select(
            "product_category_name",
            F.col("q")[0].alias("median_price"),
            F.col("q")[1].alias("p90_price"),
        )
    )


def approx_top_products(t: Tables, support: float = 0.01) -> DataFrame:
    """Best-selling products by live units: every product holding at least ``support`` of
    all units.

    Units are counted with a partially aggregated ``groupBy``: each task keeps one counter
    per product it sees and spills to disk past its memory, so memory stays bounded and
    the counts are exact. Products below the support are dropped, which satisfies any
    heavy-hitter error bound.
    """
    units = (
        t.order_items.filter(F.col("product_id").isNotNull())
        .join(live_order_counts(t.shop_orders), "order_id")
        .groupBy("product_id")
        .agg(F.sum("n").cast("bigint").alias("units_estimate"))
    )
    all_units = units.agg(F.sum("units_estimate")).scalar()
    return (
        units.filter(
            F.col("units_estimate") * F.lit(SUPPORT_SCALE)
            >= all_units * F.lit(round(support * SUPPORT_SCALE))
        )
        .select("product_id", "units_estimate")
    )


def quarterly_buyers(t: Tables, lg_k: int = BUYERS_LG_K) -> DataFrame:
    """One summary of the buying accounts of each calendar quarter, any status.

    A theta sketch keeps a sample of account hashes. Unlike counts, two of them can be subtracted,
    and summaries of parts of a quarter can be united.
    """
    ts = F.col("order_purchase_timestamp")
    quarter = F.trunc(ts, "quarter").cast("timestamp_ntz").alias("quarter_start")
    buyers = t.shop_orders.filter(F.col("customer_id").isNotNull() & ts.isNotNull())
    return buyers.groupBy(quarter).agg(F.theta_sketch_agg("customer_id", lg_k).alias("buyers"))


def lost_accounts(summaries: DataFrame) -> DataFrame:
    """Estimated accounts that bought in one quarter and not in a later one, for every two quarters.

    ``summaries`` comes from :func:`quarterly_buyers`, one small row per quarter. With its default
    size the standard error is below 1% of the accounts that bought in either quarter.
    """
    start = F.col("quarter_start")
    dated = summaries.withColumn("last", summaries.agg(F.max("quarter_start")).scalar())
    later = F.explode(F.sequence(F.add_months(start, 3), F.col("last").cast("date"), F.expr("interval 3 months")))
    pairs = dated.filter("quarter_start < last").select("quarter_start", "buyers", later.alias("later"))
    others = summaries.select(start.cast("date").alias("later"), start.alias("later_quarter_start"), F.col("buyers").alias("later_buyers"))
    lost = F.theta_sketch_estimate(F.theta_difference("buyers", "later_buyers")).cast("double")
    return pairs.join(others, "later").select("quarter_start", "later_quarter_start", lost.alias("lost_accounts"))
