"""Paid money by item, so that it can be reported by seller, product and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.checks import DataCheckError

AMOUNT = "decimal(20,2)"


def item_payment_split(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each payment type of an order paid for each of its items, exact to the cent.

    A paid sum is split in proportion to price plus freight, or equally where
    these add up to 0.  Shares are rounded down to whole cents, and the cents
    left over go one each to the items that lost most by it, ties to the
    smaller item number.  Sums that no item can take keep a row without one.
    All steps share one partitioning by order; an order's items are ranked in
    one task, they are few.
    """
    cents = lambda money: (F.coalesce(money, F.lit(0)) * 100).cast("decimal(18,0)")
    order = Window.partitionBy("order_id")
    valued = items.select("order_id", "order_item_id", "product_id", "seller_id", (cents(F.col("price")) + cents(F.col("freight_value"))).cast("decimal(18,0)").alias("value"))
    valued = valued.withColumn("total", F.sum("value").over(order))
    # A share is value / total; both change sign where the total is negative.
    value = F.when(F.col("total") == 0, 1).when(F.col("total") < 0, -F.col("value")).otherwise(F.col("value")).cast("decimal(18,0)")
    total = F.when(F.col("total") == 0, F.count(F.lit(1)).over(order)).otherwise(F.abs("total")).cast("decimal(18,0)")
    weighted = valued.withColumns({"value": value, "total": total})

    paid = payments.groupBy("order_id", "payment_type").agg(F.coalesce(F.sum(cents(F.col("payment_value"))), F.lit(0)).cast("decimal(18,0)").alias("paid"))
    shares = paid.join(weighted, "order_id", "left").withColumn("product", F.col("paid") * F.col("value"))
    shares = shares.withColumn("lost", F.expr("pmod(product, total)")).withColumn("share", F.expr("(product - lost) div total"))
    same = Window.partitionBy("order_id", "payment_type")
    left_over = F.col("paid") - F.sum("share").over(same)
    rank = F.row_number().over(same.orderBy(F.desc("lost"), "order_item_id"))
    amount = F.when(F.col("order_item_id").isNull(), F.col("paid")).otherwise(F.col("share") + (rank <= left_over).cast("int"))
    return shares.select("order_id", "order_item_id", "payment_type", "product_id", "seller_id", (amount.cast("decimal(20,0)") / 100).cast(AMOUNT).alias("paid_amount"))


def require_all_money(split: DataFrame, payments: DataFrame) -> None:
    """Raise unless the split holds exactly what was paid by each payment type."""
    received = payments.select("payment_type", F.coalesce("payment_value", F.lit(0)).cast(AMOUNT).alias("amount"))
    given = split.select("payment_type", (-F.col("paid_amount")).cast(AMOUNT).alias("amount"))
    gaps = received.unionByName(given).groupBy("payment_type").agg(F.sum("amount").alias("gap")).where("gap <> 0").take(5)
    if gaps:
        raise DataCheckError(f"item payments differ from the payments received: {[(g.payment_type, str(g.gap)) for g in gaps]}")


ITEM_PAYMENT_SPLIT_SQL = """
WITH i AS (SELECT order_id, order_item_id, product_id, seller_id, CAST(100 * (coalesce(price, 0) + coalesce(freight_value, 0)) AS HUGEINT) AS v FROM order_items),
w AS (SELECT i.* EXCLUDE (v), CASE WHEN t = 0 THEN 1 ELSE v END AS v, CASE WHEN t = 0 THEN n ELSE t END AS t
      FROM i JOIN (SELECT order_id, SUM(v) AS t, COUNT(*) AS n FROM i GROUP BY order_id) USING (order_id)),
p AS (SELECT order_id, payment_type, CAST(100 * SUM(coalesce(payment_value, 0)) AS HUGEINT) AS paid FROM order_payments GROUP BY ALL),
s AS (SELECT p.*, w.* EXCLUDE (order_id), paid * v // t AS share, paid * v % t AS lost FROM p LEFT JOIN w ON p.order_id = w.order_id),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, payment_type ORDER BY lost DESC, order_item_id) AS place,
             paid - SUM(share) OVER (PARTITION BY order_id, payment_type) AS cents_left FROM s)
SELECT order_id, order_item_id, payment_type, product_id, seller_id,
       CAST(CAST(CASE WHEN order_item_id IS NULL THEN paid ELSE share + CASE WHEN place <= cents_left THEN 1 ELSE 0 END END AS DECIMAL(20,2)) / 100 AS DECIMAL(20,2)) AS paid_amount
FROM r
"""
