"""What was known about sellers at a given time, and what depends on each of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY = ("prior_orders", "prior_delivered", "prior_late", "prior_reviews", "prior_score")


def seller_history_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each order and seller, the seller's record as it stood when the order was purchased.

    Every fact about an earlier order becomes known at a moment: its purchase,
    its delivery, the answer to its review.  Running sums over these moments
    give each order what came strictly before it, so nothing from later leaks
    into training data.  Sums run over a seller's days first and then within
    each day, so even a giant seller is no single task's work.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        F.col("order_purchase_timestamp").alias("bought"),
        F.when(F.col("order_status") == "delivered", F.col("order_delivered_customer_date")).alias("delivered"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
    )
    sold = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct().join(bought, "order_id")
    answered = F.coalesce("review_answer_timestamp", "review_creation_date")
    scores = reviews.distinct().where(F.col("review_score").isNotNull() & answered.isNotNull()).select("order_id", F.col("review_score").alias("score"), answered.alias("answered"))

    def known(rows: DataFrame, moment: F.Column, **counts: F.Column) -> DataFrame:
        values = [counts.get(name, F.lit(0)).cast("long").alias(name) for name in HISTORY]
        return rows.select("seller_id", moment.alias("moment"), F.lit(None).cast("string").alias("order_id"), *values)

    one = F.lit(1)
    facts = [
        known(sold, F.col("bought"), prior_orders=one),
        known(sold.where("delivered is not null"), F.greatest("bought", "delivered"), prior_delivered=one, prior_late=F.coalesce(F.col("late").cast("int"), F.lit(0))),
        known(sold.join(scores, "order_id"), F.greatest("bought", "answered"), prior_reviews=one, prior_score=F.col("score")),
    ]
    asked = sold.select("seller_id", F.col("bought").alias("moment"), "order_id", *[F.lit(0).cast("long").alias(name) for name in HISTORY])
    moments = reduce(DataFrame.unionByName, facts, asked).withColumn("day", F.to_date("moment"))

    days = moments.groupBy("seller_id", "day").agg(*[F.sum(name).alias(name) for name in HISTORY])
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("seller_id", "day", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_days") for name in HISTORY])
    # At equal moments orders come first: what happens at that very time is not known yet.
    within = Window.partitionBy("seller_id", "day").orderBy("moment", F.col("order_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    today = moments.select("seller_id", "day", "order_id", *[F.sum(name).over(within).alias(name) for name in HISTORY]).where("order_id is not null")
    record = today.join(before, ["seller_id", "day"]).select("order_id", "seller_id", *[(F.col(name) + F.col(f"{name}_days")).alias(name) for name in HISTORY])
    mean = F.when(F.col("prior_reviews") > 0, F.col("prior_score") / F.col("prior_reviews"))
    return record.select("order_id", "seller_id", *HISTORY[:-1], mean.alias("prior_mean_score"))


def seller_loss_exposure(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, products and buyers of each seller, and those that no other seller has.

    A product or buyer is a seller's alone if the smallest and the largest
    seller id among its rows are the same, which is counted before the shuffle
    however many rows a product has.
    """
    sold = items.where(F.col("seller_id").isNotNull()).select("order_id", "product_id", "seller_id", "price")
    alone = F.min("seller_id") == F.max("seller_id")
    products = sold.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(alone.alias("alone"), F.min("seller_id").alias("seller_id"), F.sum("price").alias("sole_revenue"))
    accounts = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    persons = orders.select("order_id", "customer_id").join(accounts, "customer_id").select("order_id", "customer_unique_id")
    buyers = sold.select("order_id", "seller_id").distinct().join(persons, "order_id").select("seller_id", "customer_unique_id").distinct()
    loyal = buyers.groupBy("customer_unique_id").agg(alone.alias("alone"), F.min("seller_id").alias("seller_id"))
    count = F.count(F.lit(1))
    parts = [
        sold.groupBy("seller_id").agg(F.sum("price").alias("revenue")),
        products.where("alone").groupBy("seller_id").agg(count.alias("sole_products"), F.sum("sole_revenue").alias("sole_revenue")),
        buyers.groupBy("seller_id").agg(count.alias("buyers")),
        loyal.where("alone").groupBy("seller_id").agg(count.alias("sole_buyers")),
    ]
    kinds = {"revenue": "decimal(20,2)", "sole_products": "long", "sole_revenue": "decimal(20,2)", "buyers": "long", "sole_buyers": "long"}
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("seller_id").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in kinds.items()])


SELLER_HISTORY_AT_PURCHASE_SQL = """
WITH sold AS (SELECT DISTINCT i.seller_id, h.* FROM order_items i JOIN order_headers h USING (order_id)
              WHERE i.seller_id IS NOT NULL AND h.order_purchase_timestamp IS NOT NULL),
pairs AS (SELECT a.order_id, a.seller_id, a.order_purchase_timestamp AS t, b.order_id AS prior_id,
                 coalesce(b.order_status = 'delivered' AND b.order_delivered_customer_date < a.order_purchase_timestamp, false) AS delivered,
                 coalesce(b.order_delivered_customer_date > b.order_estimated_delivery_date, false) AS late
          FROM sold a LEFT JOIN sold b ON a.seller_id = b.seller_id AND b.order_purchase_timestamp < a.order_purchase_timestamp),
scored AS (SELECT p.order_id, p.seller_id, COUNT(*) AS n, AVG(review_score) AS score
           FROM pairs p JOIN (SELECT DISTINCT * FROM order_reviews) r ON r.order_id = p.prior_id
           WHERE review_score IS NOT NULL AND coalesce(review_answer_timestamp, review_creation_date) < t GROUP BY ALL)
SELECT order_id, seller_id, COUNT(prior_id) AS prior_orders, COUNT(*) FILTER (delivered) AS prior_delivered,
       COUNT(*) FILTER (delivered AND late) AS prior_late, coalesce(any_value(n), 0) AS prior_reviews, any_value(score) AS prior_mean_score
FROM pairs LEFT JOIN scored USING (order_id, seller_id) GROUP BY order_id, seller_id
"""

SELLER_LOSS_EXPOSURE_SQL = """
WITH i AS (SELECT o.*, customer_unique_id AS person FROM order_items o LEFT JOIN order_headers USING (order_id) LEFT JOIN customers USING (customer_id)
           WHERE seller_id IS NOT NULL),
sole AS (SELECT product_id FROM i WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(DISTINCT seller_id) = 1),
loyal AS (SELECT person FROM i WHERE person IS NOT NULL GROUP BY person HAVING COUNT(DISTINCT seller_id) = 1)
SELECT seller_id, CAST(coalesce(SUM(price), 0) AS DECIMAL(20,2)) AS revenue,
       COUNT(DISTINCT product_id) FILTER (product_id IN (FROM sole)) AS sole_products,
       CAST(coalesce(SUM(price) FILTER (product_id IN (FROM sole)), 0) AS DECIMAL(20,2)) AS sole_revenue,
       COUNT(DISTINCT person) AS buyers, COUNT(DISTINCT person) FILTER (person IN (FROM loyal)) AS sole_buyers
FROM i GROUP BY seller_id
"""
