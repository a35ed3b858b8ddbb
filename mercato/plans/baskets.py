"""Products bought together, for bundle offers and 'frequently bought together' widgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of an order that one task pairs with as many others.
BLOCK = 1000


def product_pairs(held: DataFrame, block: int = BLOCK) -> DataFrame:
    """Orders per pair of products: ``product_id`` < ``partner_id`` and ``orders_together``.

    ``held`` has one row per order and product.  An order of more than
    ``block`` products is cut into blocks by hash, and every two blocks meet
    under a key of their own, so its pairs spread over many tasks.  Pairs are
    counted before they are shuffled.
    """
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    sided = held.join(sizes.where("n > 1"), "order_id").withColumn("side", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    dealt = sided.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = dealt.select("order_id", F.col("side").alias("low"), F.col("other").alias("high"), "product_id")
    right = dealt.select("order_id", F.col("other").alias("low"), F.col("side").alias("high"), F.col("product_id").alias("partner_id"))
    pairs = left.join(right, ["order_id", "low", "high"]).where("product_id < partner_id")
    return pairs.groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("orders_together"))


def frequently_bought_together(items: DataFrame, n: int = 5, block: int = BLOCK) -> DataFrame:
    """Each product's ``n`` partners found in most of its orders, and their share of these orders.

    Further units of a product in an order add nothing; equal counts go to the
    smaller partner.  Only the first ``n`` partners of a product leave each
    task, so a product that is bought with everything stays cheap to rank.
    """
    held = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    pairs = product_pairs(held, block)
    both = pairs.unionByName(pairs.select(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"), "orders_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id")
    best = both.withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= n)
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    return best.join(orders, "product_id").select(
        "product_id", "partner_id", "partner_rank", "orders_together", "product_orders", (F.col("orders_together") / F.col("product_orders")).alias("confidence")
    )


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS partner_id, COUNT(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id) AS INT) AS partner_rank FROM pairs)
SELECT product_id, partner_id, partner_rank, orders_together, product_orders, orders_together / product_orders AS confidence
FROM ranked JOIN (SELECT product_id, COUNT(*) AS product_orders FROM held GROUP BY product_id) USING (product_id)
WHERE partner_rank <= 5
"""
