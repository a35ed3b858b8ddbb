"""Further analyses over the same warehouse: flows, distances, trends, cohorts.

The published project answers fourteen questions; these extend them along the
same lines (revenue over time, delivery geography, buyer behaviour, seller
quality).  Like the analyses, each is a lazy DataFrame function.

Scale notes: order-level facts are joined once per order, never per item
pair; item rows are pre-aggregated to the grain a result needs before they
meet larger tables; windows are partitioned by a calendar key or run over a
handful of final groups; ranks over persons or sellers use the distributed
tiles in ``mercato.operators.tiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import (
    days_between,
    haversine_km,
    is_blank,
    month_index,
    month_key,
    safe_ratio,
    seconds_between,
)
from mercato.functions.exact import mean_round_half_up
from mercato.operators.tiles import equal_count_tiles, grouped_median
from mercato.plans.analyses import review_scores_per_order, seller_segment

MONEY_SUM = T.DecimalType(20, 2)


def state_flow_matrix(items: DataFrame, sellers_dim: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Items, revenue, freight, orders and mean lead time per (seller state, buyer state).

    Items are first summed per (cell, order), which also gives each order's
    lead time once, so the mean over distinct orders needs no second pass.
    """
    per_item = (
        items.select("order_id", "seller_id", "price", "freight_value")
        .join(sellers_dim.select("seller_id", "seller_state"), "seller_id", "left")
        .join(orders_fact.select("order_id", "customer_state", "actual_lead_time_days"), "order_id", "left")
    )
    per_order = per_item.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum("price").alias("__rev"),
        F.sum("freight_value").alias("__frt"),
        F.first("actual_lead_time_days", ignorenulls=True).alias("__lead"),
    )
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("__rows").alias("item_rows"),
        F.sum("__rev").cast(MONEY_SUM).alias("revenue"),
        F.sum("__frt").cast(MONEY_SUM).alias("freight"),
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("__lead").cast("double")).alias("mean_lead_days"),
    )


def seller_customer_distance(
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    zips_dim: DataFrame,
) -> DataFrame:
    """Great-circle distance between seller and buyer zip centroids per state pair.

    Item rows are aggregated per (seller zip, buyer zip) pair before the
    centroids are joined, so each distance is computed once per zip pair.
    """
    seller_side = items.select("order_id", "seller_id", "freight_value").join(
        sellers.select(
            "seller_id", F.col("seller_zip_code_prefix").alias("s_zip"), "seller_state"
        ),
        "seller_id",
    )
    buyer_side = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("c_zip"), "customer_state"),
        "customer_id",
    )
    pairs = (
        seller_side.join(buyer_side, "order_id")
        .groupBy("s_zip", "seller_state", "c_zip", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.sum("freight_value").alias("__fsum"),
            F.count("freight_value").alias("__fn"),
        )
    )
    s_geo = zips_dim.select(F.col("zip_code").alias("s_zip"), F.col("avg_lat").alias("s_lat"), F.col("avg_lng").alias("s_lng"))
    c_geo = zips_dim.select(F.col("zip_code").alias("c_zip"), F.col("avg_lat").alias("c_lat"), F.col("avg_lng").alias("c_lng"))
    located = pairs.join(s_geo, "s_zip").join(c_geo, "c_zip").withColumn(
        "__km", haversine_km("s_lat", "s_lng", "c_lat", "c_lng")
    )
    return located.groupBy("seller_state", "customer_state").agg(
        F.sum("__rows").alias("item_rows"),
        (F.sum(F.col("__km") * F.col("__rows")) / F.sum("__rows")).alias("mean_distance_km"),
        F.max("__km").alias("max_distance_km"),
        safe_ratio(F.sum("__fsum"), F.sum("__fn")).alias("mean_freight"),
    )


def category_monthly_trend(orders_fact: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Delivered revenue per (purchase month, primary category) and its share of the month.

    ``categories`` gives each order's primary category; pass None when the
    order rows already carry ``category_name``.
    """
    delivered = orders_fact.where(F.col("is_delivered") == 1)
    if categories is None:
        rows = delivered.select("order_id", "order_purchase_timestamp", "total_order_value", "category_name")
    else:
        rows = delivered.select("order_id", "order_purchase_timestamp", "total_order_value").join(
            categories, "order_id", "left"
        )
    per_cell = (
        rows
        .groupBy(month_key("order_purchase_timestamp").alias("month"), "category_name")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").cast(MONEY_SUM).alias("gmv"))
    )
    month_total = F.sum("gmv").over(Window.partitionBy("month"))
    return per_cell.withColumn("month_share", safe_ratio("gmv", month_total))


def monthly_sales_growth(orders_fact: DataFrame) -> DataFrame:
    """Delivered revenue per calendar month (gaps filled with 0) and month-over-month growth.

    Months are generated from the first to the last month with a delivered
    order; the previous-month window runs over that calendar (one row per
    month), not over orders.
    """
    delivered = orders_fact.where(F.col("is_delivered") == 1).where(F.col("order_purchase_timestamp").isNotNull())
    per_month = delivered.groupBy(month_key("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("__orders"), F.sum("total_order_value").cast(MONEY_SUM).alias("__rev")
    )
    first_day = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    span = delivered.agg(F.min(first_day).alias("lo"), F.max(first_day).alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("__day")
    ).select(month_key("__day").alias("month"))
    filled = calendar.join(per_month, "month", "left").select(
        "month",
        F.coalesce("__orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("__rev", F.lit(0).cast(MONEY_SUM)).alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return filled.withColumn("prev_revenue", prev).withColumn(
        "growth",
        F.when(
            F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
            F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0,
        ),
    )


def review_response_time(reviews_dim: DataFrame) -> DataFrame:
    """Hours from review creation to answer per score: count, mean, exact median, over a week."""
    waits = reviews_dim.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    ).select(
        "review_score",
        (seconds_between("review_creation_date", "review_answer_timestamp") / 3600.0).alias("wait"),
    )
    stats = waits.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("wait").alias("mean_hours"),
        F.count_if(F.col("wait") > 168).alias("over_week"),
    )
    medians = grouped_median(waits, ["review_score"], "wait", "median_hours")
    return stats.join(medians, stats["review_score"].eqNullSafe(medians["review_score"]), "left").select(
        stats["review_score"], "reviews", "mean_hours", "median_hours", "over_week"
    )


def payment_installments_profile(payments: DataFrame) -> DataFrame:
    """Payment rows, orders and value per (payment type, installments)."""
    return payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast(MONEY_SUM).alias("total_value"),
    ).withColumn("mean_value", safe_ratio("total_value", "payment_rows"))


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per (purchase month, status) and their share of the month."""
    cells = orders.groupBy(
        month_key("order_purchase_timestamp").alias("month"), "order_status"
    ).agg(F.count(F.lit(1)).alias("orders"))
    return cells.withColumn("month_share", safe_ratio("orders", F.sum("orders").over(Window.partitionBy("month"))))


def seller_scorecard(
    sellers_dim: DataFrame, items: DataFrame, orders_fact: DataFrame, reviews_dim: DataFrame
) -> DataFrame:
    """Every selling seller: orders, items, revenue, rating, delivered orders, late rate, segment.

    Items are summed per (seller, order) first; order-level facts (delivery
    flags, review score sums) then join once per seller-order.
    """
    per_seller_order = (
        items.join(sellers_dim.select("seller_id"), "seller_id", "left_semi")
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("__rows"), F.sum("price").alias("__rev"))
    )
    enriched = per_seller_order.join(
        orders_fact.select("order_id", "is_delivered", "is_late_delivery"), "order_id", "left"
    ).join(review_scores_per_order(reviews_dim), "order_id", "left")
    delivered = F.coalesce(F.col("is_delivered"), F.lit(0)) == 1
    g = enriched.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("__rows").alias("item_rows"),
        F.sum("__rev").cast(MONEY_SUM).alias("revenue"),
        F.sum(F.col("__score_sum") * F.col("__rows")).alias("__s"),
        F.sum(F.col("__score_n") * F.col("__rows")).alias("__n"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(delivered & (F.col("is_late_delivery") == 1)).alias("__late"),
    )
    rating = safe_ratio("__s", "__n")
    return g.join(sellers_dim.select("seller_id", "seller_state"), "seller_id").select(
        "seller_id",
        "seller_state",
        "orders",
        "item_rows",
        "revenue",
        rating.alias("rating"),
        "delivered_orders",
        safe_ratio("__late", "delivered_orders").alias("late_rate"),
        seller_segment("orders", rating, 50, 3.0, 4.5).alias("segment"),
    )


def delivery_estimate_calibration(orders_fact: DataFrame) -> DataFrame:
    """Delivered orders per buyer state and length of the estimate: how many arrived within it, to tune estimates.

    ``mean_gap_days`` (positive is early) shows how far an estimate could move.
    """
    times = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    known = orders_fact.where(F.col("is_delivered") == 1).dropna(subset=list(times))
    days = F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date("order_purchase_timestamp"))
    groups = known.groupBy("customer_state", days.alias("estimate_days")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_late_delivery") == 0).alias("on_time_orders"),
        F.avg(F.col("delivery_gap_days").cast("double")).alias("mean_gap_days"),
    )
    return groups.select(
        "customer_state", "estimate_days", "orders", "on_time_orders", (F.col("on_time_orders") / F.col("orders")).alias("on_time_share"), "mean_gap_days"
    )


PRICE_BANDS = (50, 100, 250, 500)


def category_price_bands(items: DataFrame, products_dim: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Item rows, revenue and reviews per category and price band, to see which price levels draw complaints.

    ``latest_scores`` holds one review score per order.  An order counts once
    per category and band, however many of its items fall there.
    """
    band = F.when(F.col("price") > PRICE_BANDS[-1], f"over {PRICE_BANDS[-1]}")
    for limit in reversed(PRICE_BANDS):
        band = F.when(F.col("price") <= limit, f"up to {limit}").otherwise(band)
    cell = ["category_name", "price_band", "order_id"]
    per_order = (
        items.select("order_id", "product_id", "price", band.alias("price_band"))
        .join(products_dim.select("product_id", "category_name"), "product_id", "left")
        .groupBy(*cell)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))
    )
    scored = per_order.join(latest_scores.select("order_id", "review_score"), "order_id", "left")
    reviewed = F.count("review_score")
    return scored.groupBy("category_name", "price_band").agg(
        F.sum("n").alias("item_rows"),
        F.sum("total").cast(MONEY_SUM).alias("revenue"),
        reviewed.alias("reviewed_orders"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.when(reviewed > 0, F.count_if(F.col("review_score") <= 2) / reviewed).alias("detractor_share"),
    )


def customer_360(customers: DataFrame, orders_fact: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Per person: accounts, orders, delivered orders, spend, first and last purchase, mean score.

    ``latest_scores`` holds one review score per order (the latest review).
    Order ids are unique in the fact and every join here is a lookup, so
    each order is one row: orders are counted directly and only accounts
    need a distinct count (one distinct aggregate plans without an expand).
    """
    per_order = (
        orders_fact.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "total_order_value")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(latest_scores, "order_id", "left")
    )
    return per_order.groupBy("customer_unique_id").agg(
        F.countDistinct("customer_id").alias("accounts"),
        F.count("order_id").alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.sum("total_order_value").cast(MONEY_SUM).alias("gmv"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
    )


def customer_rfm_segments(customers: DataFrame, orders_fact: DataFrame, tiles: int = 5) -> DataFrame:
    """Recency, frequency and money scores 1..tiles per buying person (delivered orders).

    Each score cuts all persons into equal-count tiles (earlier tiles take
    the remainder), computed with a distributed global rank.
    """
    reference_date = orders_fact.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    delivered = (
        orders_fact.where(F.col("order_status") == "delivered")
        .select("order_id", "customer_id", "order_purchase_timestamp", "total_order_value")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    )
    persons = delivered.groupBy("customer_unique_id").agg(
        F.datediff(reference_date, F.max(F.to_date("order_purchase_timestamp"))).alias("recency_days"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("total_order_value").cast(MONEY_SUM).alias("monetary"),
    )
    pid = F.col("customer_unique_id").asc_nulls_first()
    scored = equal_count_tiles(persons, [F.col("recency_days").desc_nulls_last(), pid], tiles, "r_score")
    scored = equal_count_tiles(scored, [F.col("frequency").asc_nulls_first(), pid], tiles, "f_score")
    scored = equal_count_tiles(scored, [F.col("monetary").asc_nulls_first(), pid], tiles, "m_score")
    return scored.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.format_string("R%dF%dM%d", "r_score", "f_score", "m_score").alias("segment"),
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase month and the share of each cohort buying later."""
    person_months = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", month_index("order_purchase_timestamp").alias("__m"))
        .join(
            customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"),
            "customer_id",
        )
        .select("customer_unique_id", "__m")
        .distinct()
    )
    firsts = person_months.groupBy("customer_unique_id").agg(F.min("__m").alias("__c"))
    active = (
        person_months.join(firsts, "customer_unique_id")
        .groupBy("__c", (F.col("__m") - F.col("__c")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    sizes = firsts.groupBy("__c").agg(F.count(F.lit(1)).alias("cohort_size"))
    cohort_month = F.format_string("%04d-%02d", F.floor(F.col("__c") / 12).cast("int"), (F.col("__c") % 12 + 1).cast("int"))
    return active.join(sizes, "__c").select(
        cohort_month.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_persons",
        "cohort_size",
        safe_ratio("active_persons", "cohort_size").alias("retention"),
    )


def lead_time_rows(orders_fact: DataFrame) -> DataFrame:
    """Delivered orders with a lead time: (customer_state, actual_lead_time_days)."""
    return orders_fact.where(
        (F.col("is_delivered") == 1) & F.col("actual_lead_time_days").isNotNull()
    ).select("customer_state", "actual_lead_time_days")


def late_alert_rows(orders: DataFrame) -> DataFrame:
    """Delivered orders that arrived after their estimate, with days late."""
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return orders.where((F.col("order_status") == "delivered") & (delivered > estimate)).select(
        "order_id",
        delivered.alias("delivered_at"),
        estimate.alias("estimated_at"),
        days_between(estimate, delivered).alias("days_late"),
    )


def route_lateness(items: DataFrame, sellers_dim: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Late-delivery share and delay per (seller state, buyer state) route.

    Over delivered orders with a delivery time; an order shipped from two
    seller states counts on both routes, once each.  days_late is the mean
    calendar days past the estimate among the late orders.
    """
    delivered = orders_fact.where(
        (F.col("is_delivered") == 1) & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        "customer_state",
        "is_late_delivery",
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("__late_days"),
    )
    routes = (
        items.select("order_id", "seller_id")
        .join(sellers_dim.select("seller_id", "seller_state"), "seller_id", "left")
        .select("order_id", "seller_state")
        .distinct()
    )
    per_route = routes.join(delivered, "order_id")
    late = F.col("is_late_delivery") == 1
    return per_route.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        safe_ratio(F.count_if(late), F.count(F.lit(1))).alias("late_share"),
        F.avg(F.when(late, F.col("__late_days").cast("double"))).alias("mean_days_late"),
    )


def repeat_purchase_interval(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from a person's first to second order, summarised per first-purchase month.

    Persons are buyer ids with at least two orders that have a purchase time
    (all statuses); orders placed at the same moment are taken in order-id
    order.  Per cohort month: persons who came back, and the mean and exact
    median of the calendar days between their first and second order.  The
    first and second orders are grouped minima (combined map-side), so a
    person with very many orders is no hot spot.
    """
    placed = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(
            customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"),
            "customer_id",
        )
        .select("customer_unique_id", F.struct("order_purchase_timestamp", "order_id").alias("__o"))
    )
    firsts = placed.groupBy("customer_unique_id").agg(F.min("__o").alias("__first"))
    seconds = (
        placed.join(firsts, "customer_unique_id")
        .where(F.col("__o") > F.col("__first"))
        .groupBy("customer_unique_id", "__first")
        .agg(F.min("__o").alias("__second"))
    )
    gaps = seconds.select(
        month_key("__first.order_purchase_timestamp").alias("cohort_month"),
        days_between("__first.order_purchase_timestamp", "__second.order_purchase_timestamp").alias("days"),
    )
    stats = gaps.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("repeat_persons"), F.avg(F.col("days").cast("double")).alias("mean_days")
    )
    medians = grouped_median(gaps, ["cohort_month"], "days", "median_days")
    return stats.join(medians, "cohort_month").select("cohort_month", "repeat_persons", "mean_days", "median_days")


def review_score_by_category(orders_one_review: DataFrame) -> DataFrame:
    """Review quality per primary category, each order counted once with its latest review.

    Over orders with a review score: reviewed orders, the exact mean score
    rounded half up to cents, the detractor (1-2) and promoter (4-5) shares,
    and their difference as a net promoter score in points.
    """
    scored = orders_one_review.where(F.col("review_score").isNotNull())
    n = F.count(F.lit(1))
    detractors = F.count_if(F.col("review_score") <= 2)
    promoters = F.count_if(F.col("review_score") >= 4)
    return scored.groupBy("category_name").agg(
        n.alias("reviewed_orders"),
        mean_round_half_up("review_score", 2).cast("decimal(3,2)").alias("mean_score"),
        safe_ratio(detractors, n).alias("detractor_share"),
        safe_ratio(promoters, n).alias("promoter_share"),
        ((promoters - detractors) * 100.0 / n).alias("nps"),
    )


DISTANCE_BANDS_KM = (100.0, 300.0, 700.0, 1500.0)


def freight_by_distance_band(
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    zips_dim: DataFrame,
    edges_km: tuple[float, ...] = DISTANCE_BANDS_KM,
) -> DataFrame:
    """Freight per item and freight share of price by seller-to-buyer distance band.

    Distances are great-circle between zip centroids, as in
    :func:`seller_customer_distance`, and item rows are first summed per zip
    pair.  Band i covers distances up to edges_km[i] (inclusive) above the
    previous edge; the last band is open.  Items whose zips have no centroid
    are skipped.
    """
    seller_side = items.select("order_id", "seller_id", "price", "freight_value").join(
        sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("s_zip")), "seller_id"
    )
    buyer_side = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("c_zip")), "customer_id"
    )
    pairs = (
        seller_side.join(buyer_side, "order_id")
        .groupBy("s_zip", "c_zip")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.sum("freight_value").alias("__freight"),
            F.count("freight_value").alias("__freight_n"),
            F.sum("price").alias("__price"),
        )
    )
    s_geo = zips_dim.select(F.col("zip_code").alias("s_zip"), F.col("avg_lat").alias("s_lat"), F.col("avg_lng").alias("s_lng"))
    c_geo = zips_dim.select(F.col("zip_code").alias("c_zip"), F.col("avg_lat").alias("c_lat"), F.col("avg_lng").alias("c_lng"))
    km = haversine_km("s_lat", "s_lng", "c_lat", "c_lng")
    band = F.lit(len(edges_km))
    for i in reversed(range(len(edges_km))):
        band = F.when(km <= edges_km[i], i).otherwise(band)
    lower = F.element_at(F.array(*[F.lit(e) for e in (0.0, *edges_km)]), band + 1)
    located = pairs.join(s_geo, "s_zip").join(c_geo, "c_zip").select("*", km.alias("__km"), band.alias("band"))
    return located.groupBy("band").agg(
        F.first(lower).alias("from_km"),
        F.sum("__rows").alias("item_rows"),
        (F.sum(F.col("__km") * F.col("__rows")) / F.sum("__rows")).alias("mean_distance_km"),
        safe_ratio(F.sum("__freight"), F.sum("__freight_n")).alias("mean_freight"),
        safe_ratio(F.sum("__freight"), F.sum("__price")).alias("freight_share_of_price"),
    ).select(F.col("band").cast("int").alias("band"), "from_km", "item_rows", "mean_distance_km", "mean_freight", "freight_share_of_price")


def payment_gap_orders(financials: DataFrame, payments: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Orders whose payments differ from item value plus freight by more than ``tolerance``.

    ``financials`` is the order financials fact (one row per order, with the
    balance).  The payment types an order used are listed alphabetically; an
    order has at most a handful, so collecting them per order is bounded.
    """
    types = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.concat_ws(",", F.array_sort(F.collect_set("payment_type"))).alias("payment_types")
    )
    gaps = financials.where(F.abs(F.col("balance")) > F.lit(tolerance))
    return gaps.join(types, "order_id", "left").select(
        "order_id", "order_status", "gmv", "total_freight", "payments_total", "balance", "payment_types"
    )


def seller_response_quality(items: DataFrame, sellers_dim: DataFrame, reviews_dim: DataFrame) -> DataFrame:
    """Per seller: reviews of its orders, share with a written comment, mean hours to answer.

    Each (seller, order) pair meets the order's surviving reviews once, so a
    seller is not weighted by how many items an order held.
    """
    pairs = (
        items.where(F.col("seller_id").isNotNull())
        .join(sellers_dim.select("seller_id"), "seller_id", "left_semi")
        .select("seller_id", "order_id")
        .distinct()
    )
    reviews = reviews_dim.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.when(is_blank("review_comment_message"), 0).otherwise(1).alias("__commented"),
        (seconds_between("review_creation_date", "review_answer_timestamp") / 3600.0).alias("__hours"),
    )
    joined = pairs.join(reviews, "order_id")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("__commented").cast("double")).alias("commented_share"),
        F.avg("__hours").alias("mean_answer_hours"),
    )
