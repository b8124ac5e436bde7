"""Products bought together: pairs of products that share many orders.

Counting is exact and never enumerates every pair inside a very large order:

1. A pair can reach ``min_orders`` shared orders only if each product is in at least
   ``min_orders`` orders, so baskets are first reduced to such frequent products.
2. Orders with at most ``basket_limit`` frequent products ("small" baskets) emit their
   pairs; that is at most ``basket_limit**2 / 2`` pairs per order.
3. Larger baskets are counted without enumerating their pairs. With ``G`` large
   baskets, a pair seen in small baskets can qualify only if its small-basket count is at
   least ``min_orders - G``; for just those candidates, the large baskets holding both
   products are counted with two equi-joins. The first one lists the baskets of the pair's
   rarer product, so a very popular product's baskets are not listed for each of its pairs.
4. A pair seen only in large baskets needs ``min_orders`` large baskets in common. Such
   pairs are found with a prefix filter: order the large baskets by size, and let each
   product keep all of its large baskets except its last ``min_orders - 1``. Two products
   sharing ``min_orders`` large baskets must share one they both keep, so only the pairs
   of kept entries inside a basket become candidates, and those are verified exactly as
   in step 3. The largest baskets come last and are the ones products drop, and when
   ``G < min_orders`` no product keeps anything. The last ``min_orders - 1`` baskets per
   product come from a row-number filter, which Spark limits on each map partition before
   the shuffle, so no product's baskets gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.sources.tables import Tables


def _pairs_within(baskets: DataFrame) -> DataFrame:
    """(product_a, product_b, orders_together) over the pairs inside each basket."""
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )


def _large_only_candidates(sized: DataFrame, basket_limit: int, min_orders: int) -> DataFrame:
    """Candidate pairs that could share ``min_orders`` large baskets (a prefix filter).

    Each product drops its last ``min_orders - 1`` large baskets in (size, order_id)
    order and keeps the rest; only pairs kept in the same basket are returned.
    """
    large = sized.filter(F.col("basket_size") > basket_limit)
    last_first = Window.partitionBy("product_id").orderBy(
        F.col("basket_size").desc(), F.col("order_id").desc()
    )
    dropped = (
        large.withColumn("from_end", F.row_number().over(last_first))
        .filter(F.col("from_end") < min_orders)
        .select("product_id", "order_id")
    )
    kept = large.select("order_id", "product_id").join(
        dropped, ["product_id", "order_id"], "left_anti"
    )
    return _pairs_within(kept).select("product_a", "product_b")


def products_bought_together(
    t: Tables, min_orders: int = 10, basket_limit: int = 100
) -> DataFrame:
    """Unordered pairs of distinct products found together in at least ``min_orders``
    orders, with ``product_a < product_b``.

    Columns: ``product_a``, ``product_b``, ``orders_together``, ``orders_a``, ``orders_b``
    and ``lift = orders_together * total_orders / (orders_a * orders_b)``, where
    ``total_orders`` counts orders with at least one non-null product. Any order status
    counts; repeated lines add nothing.
    """
    lines = t.order_items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    # Support and pairs read the same distinct rows, so Spark shuffles them once. Lines without
    # an order count together as one order of their product, but pair with nothing.
    baskets = lines.filter(F.col("order_id").isNotNull()).distinct()
    unplaced = lines.filter(F.col("order_id").isNull()).distinct()
    support = baskets.unionByName(unplaced).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_p"))
    frequent = baskets.join(
        support.filter(F.col("orders_p") >= min_orders).select("product_id"),
        "product_id",
        "left_semi",
    )
    # The window leaves the rows dealt and sorted by order, which the pairs' join goes on with.
    sized = frequent.withColumn("basket_size", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    small = sized.filter(F.col("basket_size").between(2, basket_limit)).select("order_id", "product_id")
    large = sized.filter(F.col("basket_size") > basket_limit).select("order_id", "product_id")
    counts = _pairs_within(small)
    sup_a = support.select(F.col("product_id").alias("product_a"), F.col("orders_p").alias("orders_a"))
    sup_b = support.select(F.col("product_id").alias("product_b"), F.col("orders_p").alias("orders_b"))

    total_orders, long_orders = (
        lines.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .agg(F.count("order_id"), F.count_if(F.col("lines") > basket_limit))
        .first()
    )
    # Only an order with more lines than the limit can hold more products than that.
    large_baskets = large.select("order_id").distinct().count() if long_orders else 0
    if large_baskets:
        holds_rarer = large.select("order_id", F.col("product_id").alias("rarer"))
        holds_other = large.select("order_id", F.col("product_id").alias("other"))
        candidates = counts.filter(F.col("orders_together") >= min_orders - large_baskets)
        pairs = candidates.select("product_a", "product_b")
        if large_baskets >= min_orders:
            pairs = pairs.unionByName(_large_only_candidates(sized, basket_limit, min_orders))
            pairs = pairs.distinct()
        a_is_rarer = F.col("orders_a") <= F.col("orders_b")
        large_hits = (
            pairs.join(sup_a, "product_a")
            .join(sup_b, "product_b")
            .withColumn("rarer", F.when(a_is_rarer, F.col("product_a")).otherwise(F.col("product_b")))
            .withColumn("other", F.when(a_is_rarer, F.col("product_b")).otherwise(F.col("product_a")))
            .join(holds_rarer, "rarer")
            .join(holds_other, ["order_id", "other"])
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("large_together"))
        )
        counts = (
            pairs.join(candidates, ["product_a", "product_b"], "left")
            .join(large_hits, ["product_a", "product_b"], "left")
            .select(
                "product_a",
                "product_b",
                (
                    F.coalesce("orders_together", F.lit(0))
                    + F.coalesce("large_together", F.lit(0))
                ).alias("orders_together"),
            )
        )

    return (
        counts.filter(F.col("orders_together") >= min_orders)
        .join(sup_a, "product_a")
        .join(sup_b, "product_b")
        .select(
            "product_a",
            "product_b",
            F.col("orders_together").cast("bigint").alias("orders_together"),
            F.col("orders_a").cast("bigint").alias("orders_a"),
            F.col("orders_b").cast("bigint").alias("orders_b"),
            (
                F.col("orders_together").cast("double")
                * total_orders
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
tot AS (SELECT count(DISTINCT order_id) AS total_orders FROM b),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT p.product_a, p.product_b, p.orders_together, sa.n AS orders_a, sb.n AS orders_b,
       CAST(p.orders_together AS DOUBLE) * tot.total_orders / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, tot
"""
