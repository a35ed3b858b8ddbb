"""Star-schema warehouse built from the raw tables.

Five dimensions (zip places, products, reviews, buyer accounts, sellers), two
facts (orders, order items) and three further warehouse tables (order
financials with payments, one review per order, a calendar).  Each builder is
a lazy DataFrame function; storing and key checks happen in ``mercato.jobs``.

Scale notes: items are pre-aggregated to one row per order before they meet
the order headers (a many-to-one join instead of a fan-out), per-key picks use
``first_per_key`` (partial limit before the shuffle), and the translation
table is the only side small enough by construction to broadcast; every other
join is left to adaptive execution, which broadcasts at run time only what
turns out to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import days_between, is_blank, nps_bucket, weekday_name
from mercato.functions.exact import decimal_mean_round_half_up, mean_from_unscaled_sum, unscaled
from mercato.operators.first_row import first_per_key

MONEY_SUM = T.DecimalType(20, 2)
COORD = T.DecimalType(18, 15)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


# --- zip places ---------------------------------------------------------------


def zip_modal_place(geo: DataFrame) -> DataFrame:
    """Most frequent exact (city, state) pair per zip prefix, with its row count.

    Ties go to the smaller city, then state, NULL smallest.  The pair counts
    are a map-side-combined aggregate, so a zip holding a large share of the
    rows costs one partial count per task.
    """
    pairs = geo.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).agg(F.count(F.lit(1)).alias("pair_rows"))
    best = first_per_key(
        pairs,
        ["zip_code"],
        [F.col("pair_rows").desc(), F.col("city").asc_nulls_first(), F.col("state").asc_nulls_first()],
    )
    return best.select("zip_code", "city", "state", "pair_rows")


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Exact mean latitude and longitude per zip prefix over all its rows.

    Repeats and outliers are included.  Means are exact and rounded half away
    from zero to 15 decimals, as decimal(18,15).
    """
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(
        decimal_mean_round_half_up("geolocation_lat", 15).cast(COORD).alias("avg_lat"),
        decimal_mean_round_half_up("geolocation_lng", 15).cast(COORD).alias("avg_lng"),
    )


def dim_geolocation(geo: DataFrame) -> DataFrame:
    """One place and one centroid per non-NULL zip prefix, in one pass.

    Rows are first counted per (zip, city, state) together with exact
    unscaled coordinate sums; a second, much smaller aggregate per zip adds
    the sums up (the centroid, as ``zip_centroids`` computes it) and picks
    the most frequent pair with ``min_by`` (as ``zip_modal_place`` does).  No
    window and no join: both aggregates combine map-side, so a zip holding a
    large share of the rows is no hot spot.
    """
    located = geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
    pairs = located.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(unscaled("geolocation_lat", 15)).alias("__lat"),
        F.count("geolocation_lat").alias("__lat_n"),
        F.sum(unscaled("geolocation_lng", 15)).alias("__lng"),
        F.count("geolocation_lng").alias("__lng_n"),
    )
    place = F.struct(F.col("city"), F.col("state"))
    zips = pairs.groupBy("zip_code").agg(
        F.sum("__lat").alias("__lat"),
        F.sum("__lat_n").alias("__lat_n"),
        F.sum("__lng").alias("__lng"),
        F.sum("__lng_n").alias("__lng_n"),
        F.min_by(place, F.struct(-F.col("__rows"), F.col("city"), F.col("state"))).alias("__place"),
    )
    return zips.select(
        "zip_code",
        mean_from_unscaled_sum("__lat", "__lat_n", 15).cast(COORD).alias("avg_lat"),
        mean_from_unscaled_sum("__lng", "__lng_n", 15).cast(COORD).alias("avg_lng"),
        F.col("__place.city").alias("city"),
        F.col("__place.state").alias("state"),
    )


# --- products, reviews, customers, sellers ------------------------------------


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category name, else the source name, else 'Unknown'.

    The translation holds one row per source category; Spark broadcasts it
    while it is small.
    """
    t = translation.select(
        F.col("product_category_name").alias("__src"),
        F.col("product_category_name_english").alias("__english"),
    )
    joined = products.join(t, products["product_category_name"] == t["__src"], "left")
    return joined.select(
        "product_id",
        F.coalesce("__english", "product_category_name", F.lit("Unknown")).alias("category_name"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def latest_review_ordering() -> list:
    """Review precedence: latest answer (else creation) time, then order, score, text."""
    return [
        F.coalesce("review_answer_timestamp", "review_creation_date").desc_nulls_last(),
        F.col("order_id").asc_nulls_first(),
        F.col("review_score").desc_nulls_last(),
        F.col("review_comment_message").asc_nulls_first(),
        F.col("review_comment_title").asc_nulls_first(),
    ]


def dim_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id: its most recently answered or created version."""
    return first_per_key(reviews, ["review_id"], latest_review_ordering()).select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Buyer accounts with both the account id and the person id, unchanged."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with city, state and zip prefix, unchanged."""
    return sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")


# --- order facts ----------------------------------------------------------------


def order_financials(items: DataFrame) -> DataFrame:
    """Per order id of the items: sum of price, sum of freight, item rows."""
    return items.groupBy("order_id").agg(
        F.sum("price").cast(MONEY_SUM).alias("total_order_value"),
        F.sum("freight_value").cast(MONEY_SUM).alias("total_freight"),
        F.count(F.lit(1)).alias("items_count"),
    )


def order_measures(orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Order headers with item totals, delivery measures and flags (no buyer place).

    Columns of ``financials`` beyond the three totals (such as a per-order
    category computed in the same pass over the items) are carried along.
    """
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    status = F.col("order_status")
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        orders.select(*ORDER_COLUMNS)
        .join(financials, "order_id", "left")
        .select(
            *ORDER_COLUMNS,
            F.coalesce("total_order_value", zero).alias("total_order_value"),
            F.coalesce("total_freight", zero).alias("total_freight"),
            F.coalesce("items_count", F.lit(0).cast("long")).alias("items_count"),
            F.when(delivered < purchase, F.lit(None).cast("int"))
            .otherwise(days_between(purchase, delivered))
            .alias("actual_lead_time_days"),
            days_between(delivered, estimate).alias("delivery_gap_days"),
            F.when(status == "delivered", 1).otherwise(0).alias("is_delivered"),
            F.when(status.isin("canceled", "unavailable"), 1).otherwise(0).alias("is_canceled"),
            F.when(delivered > estimate, 1).otherwise(0).alias("is_late_delivery"),
            *[c for c in financials.columns if c not in ("order_id", "total_order_value", "total_freight", "items_count")],
        )
    )


def with_buyer_place(measures: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer account's city, state and zip prefix (NULL when unmatched)."""
    buyer = customers.select(
        "customer_id",
        F.col("customer_city").alias("customer_city"),
        F.col("customer_state").alias("customer_state"),
        F.col("customer_zip_code_prefix").alias("customer_zip"),
    )
    return measures.join(buyer, "customer_id", "left").select(
        *measures.columns, "customer_city", "customer_state", "customer_zip"
    )


def order_fact_from(orders: DataFrame, customers: DataFrame, financials: DataFrame) -> DataFrame:
    """Order fact rows from headers, buyer accounts and per-order item totals."""
    return with_buyer_place(order_measures(orders, financials), customers)


def fact_orders_measures(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The order fact without the buyer's place.

    Analyses that never look at where the buyer lives read this, which spares
    a shuffle of the whole fact by ``customer_id`` for the buyer lookup.
    """
    return order_measures(orders, order_financials(items))


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with item totals, delivery measures, flags and buyer place.

    Totals are 0 for orders without items.  Lead time counts calendar days and
    is NULL when the delivery precedes the purchase; the gap is estimate minus
    delivery in days (positive is early); late compares the timestamps, so an
    order can be late with a gap of 0.
    """
    return order_fact_from(orders, customers, order_financials(items))


def fact_order_items(items: DataFrame) -> DataFrame:
    """Item rows keyed on (order_id, order_item_id), without the shipping limit."""
    return items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def fact_order_financials(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item value, freight, payments received and the balance.

    balance = payments_total - gmv - total_freight; positive means more was
    paid than sold (interest, for instance).  Payments are pre-aggregated per
    order before the join, like the items.
    """
    paid = payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY_SUM).alias("__paid"),
        F.count(F.lit(1)).alias("__rows"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    fin = order_financials(items)
    joined = orders.select("order_id", "order_status").join(fin, "order_id", "left").join(paid, "order_id", "left")
    gmv = F.coalesce("total_order_value", zero)
    freight = F.coalesce("total_freight", zero)
    payments_total = F.coalesce("__paid", zero)
    return joined.select(
        "order_id",
        "order_status",
        gmv.alias("gmv"),
        freight.alias("total_freight"),
        payments_total.alias("payments_total"),
        F.coalesce("__rows", F.lit(0).cast("long")).alias("payment_rows"),
        (payments_total - gmv - freight).cast(T.DecimalType(22, 2)).alias("balance"),
    )


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """One review per order id: the latest, with sentiment and a comment flag.

    Read from the raw reviews, so a review id attached to two orders counts
    for each of them.
    """
    ordering = [
        F.coalesce("review_answer_timestamp", "review_creation_date").desc_nulls_last(),
        F.col("review_id").asc_nulls_first(),
        F.col("review_score").desc_nulls_last(),
        F.col("review_comment_message").asc_nulls_first(),
        F.col("review_comment_title").asc_nulls_first(),
    ]
    latest = first_per_key(reviews, ["order_id"], ordering)
    return latest.select(
        "order_id",
        "review_id",
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
        nps_bucket("review_score").alias("sentiment"),
        F.when(is_blank("review_comment_message"), 0).otherwise(1).alias("has_comment"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase date.

    The span is one aggregate row; the days are generated from it, so the
    table grows with the calendar, not with the orders.
    """
    d = F.to_date("order_purchase_timestamp")
    span = orders.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    dow = F.dayofweek("date_key")
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day_of_month"),
        weekday_name("date_key").alias("day_of_week"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    )
