"""The order-metrics view: one analyst-facing row per order and review.

It joins the order fact to each order's primary category and its surviving
reviews.  Both joins are on ``order_id`` and both sides are already grouped
by it (the category is an aggregate per order, the reviews are keyed rows),
so Spark shuffles the order fact once and reuses that partitioning for both.
The buyer's city and state are taken from the order fact, which carries them
from the same buyer-account rows the customer dimension copies, which saves
a shuffle of the whole fact on ``customer_id``.  Built from the fact without
buyer place (``fact_orders_measures``), the view simply has no
``customer_city`` / ``customer_state`` columns: that lean variant serves the
analyses that never group by place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import nps_bucket
from mercato.operators.first_row import first_per_key

METRIC_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchase_date",
    "purchase_ts",
    "approved_ts",
    "carrier_ts",
    "delivered_ts",
    "estimated_ts",
    "customer_city",
    "customer_state",
    "category_name",
    "gmv",
    "total_freight",
    "items_count",
    "actual_lead_time_days",
    "delivery_gap_days",
    "is_late_delivery",
    "review_score",
    "nps_bucket",
)


def primary_category(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Category of each order's most expensive item that has a product row.

    NULL prices rank last and equal prices go to the smaller item number.
    Orders whose items all lack a product row get no row.  Written as a
    grouped ``min_by`` rather than a window: it combines map-side, and
    because its output is visibly one row per order, Catalyst drops the
    whole lookup (items, products, translation) from any view query that
    does not read ``category_name``.
    """
    priced = items.select("order_id", "order_item_id", "product_id", "price").join(
        products_dim.select("product_id", "category_name"), "product_id"
    )
    rank = F.struct(F.col("price").isNull(), -F.col("price"), F.col("order_item_id"))
    return priced.groupBy("order_id").agg(F.min_by("category_name", rank).alias("category_name"))


def _metrics_rows(orders_fact: DataFrame, categories: DataFrame | None, reviews: DataFrame) -> DataFrame:
    f = orders_fact
    with_category = f if categories is None else f.join(categories, "order_id", "left")
    joined = with_category.join(reviews, "order_id", "left")
    place = [c for c in ("customer_city", "customer_state") if c in f.columns]
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_approved_at").alias("approved_ts"),
        F.col("order_delivered_carrier_date").alias("carrier_ts"),
        F.col("order_delivered_customer_date").alias("delivered_ts"),
        F.col("order_estimated_delivery_date").alias("estimated_ts"),
        *place,
        "category_name",
        F.col("total_order_value").alias("gmv"),
        "total_freight",
        "items_count",
        "actual_lead_time_days",
        "delivery_gap_days",
        "is_late_delivery",
        "review_score",
        nps_bucket("review_score").alias("nps_bucket"),
    )


def order_item_summary(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per order, in one pass over the items: totals, item rows and primary category.

    Same values as ``order_financials`` plus ``primary_category``, but the
    largest table is read and shuffled once instead of twice.  Items without
    a product row count in the totals and are ignored for the category.
    """
    joined = items.select("order_id", "order_item_id", "product_id", "price", "freight_value").join(
        products_dim.select("product_id", F.col("category_name"), F.lit(True).alias("__known")), "product_id", "left"
    )
    rank = F.when(
        F.col("__known"), F.struct(F.col("price").isNull(), -F.col("price"), F.col("order_item_id"))
    )
    return joined.groupBy("order_id").agg(
        F.sum("price").cast("decimal(20,2)").alias("total_order_value"),
        F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
        F.count(F.lit(1)).alias("items_count"),
        F.min_by("category_name", rank).alias("category_name"),
    )


def surviving_review_scores(reviews: DataFrame) -> DataFrame:
    """The (review_id, order_id, score, times) of each review id's surviving version.

    The review dimension keeps, per review id, the latest version, then the
    smaller order id and the higher score, and only then compares the comment
    text.  Versions still tied at that point share order and score, so the
    view can pick among them without reading the (long) comment columns.
    """
    light = reviews.select(
        "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"
    )
    return first_per_key(
        light,
        ["review_id"],
        [
            F.coalesce("review_answer_timestamp", "review_creation_date").desc_nulls_last(),
            F.col("order_id").asc_nulls_first(),
            F.col("review_score").desc_nulls_last(),
        ],
    )


def order_metrics(orders_fact: DataFrame, categories: DataFrame | None, reviews_dim: DataFrame) -> DataFrame:
    """One row per order and surviving review; an unreviewed order appears once.

    ``categories`` gives each order's primary category; pass None when the
    order rows already carry ``category_name``.

    An order with two surviving review ids appears twice and repeats its
    money, exactly as the published view does; see
    :func:`order_metrics_one_review` for one row per order.
    """
    reviews = reviews_dim.where(F.col("order_id").isNotNull()).select("order_id", "review_score")
    return _metrics_rows(orders_fact, categories, reviews)


def latest_review_per_order(reviews_dim: DataFrame) -> DataFrame:
    """Each order's latest surviving review: answer (else creation) time, then id."""
    return first_per_key(
        reviews_dim.where(F.col("order_id").isNotNull()),
        ["order_id"],
        [
            F.coalesce("review_answer_timestamp", "review_creation_date").desc_nulls_last(),
            F.col("review_id").asc_nulls_last(),
        ],
    ).select("order_id", "review_score")


def order_metrics_one_review(
    orders_fact: DataFrame, categories: DataFrame | None, reviews_dim: DataFrame
) -> DataFrame:
    """The order-metrics view with exactly one row per order (latest review)."""
    return _metrics_rows(orders_fact, categories, latest_review_per_order(reviews_dim))


#: The order-metrics view in SQL, over folders of the warehouse tables it names.  A catalog can only keep a view as
#: text; read by folder, it shows the version it was last pointed at in every session, whatever a session has cached.
ORDER_METRICS_VIEW = """
SELECT f.order_id, f.customer_id, f.order_status, to_date(f.order_purchase_timestamp) AS purchase_date,
       f.order_purchase_timestamp AS purchase_ts, f.order_approved_at AS approved_ts,
       f.order_delivered_carrier_date AS carrier_ts, f.order_delivered_customer_date AS delivered_ts,
       f.order_estimated_delivery_date AS estimated_ts, f.customer_city, f.customer_state, c.category_name,
       f.total_order_value AS gmv, f.total_freight, f.items_count, f.actual_lead_time_days, f.delivery_gap_days,
       f.is_late_delivery, r.review_score,
       CASE WHEN r.review_score <= 2 THEN 'Detractor' WHEN r.review_score >= 4 THEN 'Promoter' ELSE 'Passive' END AS nps_bucket
FROM parquet.`{fact_orders}` f
LEFT JOIN (SELECT i.order_id, min_by(p.category_name, struct(i.price IS NULL, -i.price, i.order_item_id)) AS category_name
           FROM parquet.`{fact_order_items}` i JOIN parquet.`{dim_products}` p ON i.product_id = p.product_id
           GROUP BY i.order_id) c ON f.order_id = c.order_id
LEFT JOIN (SELECT order_id, review_score FROM parquet.`{dim_reviews}` WHERE order_id IS NOT NULL) r ON f.order_id = r.order_id
"""
