"""The business analyses over the warehouse and the order-metrics view.

Each returns typed numbers; display text (currency, percentages) is applied by
``mercato.plans.reports``.  Reporting rules that differ from Spark defaults are
kept on purpose and named in the docstrings: means of integer columns are
truncated to whole numbers, hour spans count hour boundaries, one ranking
compares the display text of a rate.  Ties at every cut are broken by the
group key so results are deterministic.

Totals used as denominators come either from a scalar subquery
(``DataFrame.scalar``), which Spark runs once and inlines as a constant, or
from a window over the handful of final groups; no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import hours_between, hours_to_days, int_avg, month_key, weekday_name
from mercato.functions.exact import mean_round_half_up, ratio_round_half_up, ratio_truncated, scale_down
from mercato.operators.tiles import equal_count_tiles

MONEY_SUM = T.DecimalType(20, 2)
RATING = T.DecimalType(3, 2)

def _delivered(m: DataFrame) -> DataFrame:
    return m.where(F.col("order_status") == "delivered")


def _score(exact: bool):
    col = "review_score"
    return mean_round_half_up(col, 2).cast(RATING) if exact else int_avg(col).cast(RATING)


def top_categories(m: DataFrame, n: int = 10, exact_avg: bool = False) -> DataFrame:
    """Primary categories of delivered orders ranked by revenue.

    Revenue sums the view's rows, so an order with two surviving reviews
    counts twice; the rating is the truncated mean (``exact_avg`` rounds the
    true mean to cents instead).  NULL category is a group.
    """
    return (
        _delivered(m)
        .groupBy("category_name")
        .agg(
            F.sum("gmv").cast(MONEY_SUM).alias("Total_Revenue"),
            F.countDistinct("order_id").alias("Total_Orders"),
            _score(exact_avg).alias("Avg_Rating"),
        )
        .orderBy(F.col("Total_Revenue").desc_nulls_last(), F.col("category_name").asc_nulls_first())
        .limit(n)
    )


def top_categories_per_order(m_one: DataFrame, n: int = 10) -> DataFrame:
    """As :func:`top_categories` over one row per order, with an exact mean score."""
    return top_categories(m_one, n=n, exact_avg=True)


def _state_delivery(m: DataFrame, min_rows: int, exact_avg: bool = False) -> DataFrame:
    late = F.count_if(F.col("is_late_delivery") == 1)
    rows = F.count(F.lit(1))
    days = (
        mean_round_half_up("actual_lead_time_days", 1) if exact_avg else int_avg("actual_lead_time_days")
    ).cast(T.DecimalType(4, 1))
    return (
        _delivered(m)
        .groupBy("customer_state")
        .agg(
            F.countDistinct("order_id").alias("Orders"),
            days.alias("Avg_Days_To_Deliver"),
            (late / rows).alias("Late_Rate"),
            late.alias("__late"),
            rows.alias("__rows"),
        )
        .where(F.col("__rows") > min_rows)
    )


def delivery_by_state(
    m: DataFrame, n: int = 5, min_rows: int = 100, numeric_sort: bool = False, exact_avg: bool = False
) -> DataFrame:
    """Delivered orders, truncated mean delivery days and late share per buyer state.

    By default states rank by the rate's display text, descending ('9.76%'
    above '23.00%'), as the published report does; ``numeric_sort`` ranks by
    the number.  The text is built from the exact late/rows fraction.
    ``exact_avg`` shows the true mean days rounded to one decimal.
    """
    g = _state_delivery(m, min_rows, exact_avg)
    if numeric_sort:
        key = F.col("Late_Rate").desc_nulls_last()
    else:
        hundredths = ratio_round_half_up("__late", "__rows", 4)
        text = F.concat(F.format_number(scale_down(hundredths, 2), 2), F.lit("%"))
        key = text.desc_nulls_last()
    return (
        g.orderBy(key, F.col("customer_state").asc_nulls_first())
        .limit(n)
        .select("customer_state", "Orders", "Avg_Days_To_Deliver", "Late_Rate")
    )


def delivery_by_state_worst(m: DataFrame, n: int = 5, min_rows: int = 100) -> DataFrame:
    """States with the highest numeric late-delivery rate among delivered orders."""
    return delivery_by_state(m, n=n, min_rows=min_rows, numeric_sort=True)


def monthly_sales(m: DataFrame, since: str = "2017-01-01") -> DataFrame:
    """Revenue of delivered orders per purchase month, newest first."""
    return (
        _delivered(m)
        .where(F.col("purchase_date") >= F.lit(since).cast("date"))
        .groupBy(month_key("purchase_date").alias("Sales_Month"))
        .agg(F.sum("gmv").cast(MONEY_SUM).alias("Revenue"))
        .orderBy(F.col("Sales_Month").desc())
    )


SPEED_BANDS = ("0-5 Days (Fast)", "6-10 Days (Normal)", "11-20 Days (Slow)", "20+ Days (Critical)")


def speed_vs_review(m: DataFrame, edges: tuple[int, int, int] = (5, 10, 20), exact_avg: bool = False) -> DataFrame:
    """Rows and truncated mean score per delivery-time band (inclusive upper edges).

    ``exact_avg`` shows the true mean score rounded to cents instead.
    """
    lead = F.col("actual_lead_time_days")
    band = (
        F.when(lead <= edges[0], SPEED_BANDS[0])
        .when(lead <= edges[1], SPEED_BANDS[1])
        .when(lead <= edges[2], SPEED_BANDS[2])
        .otherwise(SPEED_BANDS[3])
    )
    return (
        _delivered(m)
        .where(lead.isNotNull())
        .groupBy(band.alias("Delivery_Speed_Bucket"))
        .agg(F.count(F.lit(1)).alias("Orders"), _score(exact_avg).alias("Avg_Review_Score"))
        .orderBy(F.col("Avg_Review_Score").desc_nulls_last(), F.col("Delivery_Speed_Bucket").asc())
    )


def customer_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One-time and repeat buyers (persons, all statuses) with count and share."""
    per_person = (
        customers.select("customer_id", "customer_unique_id")
        .join(orders.select("customer_id", "order_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.countDistinct("order_id").alias("__orders"))
    )
    kinds = per_person.groupBy(
        F.when(F.col("__orders") == 1, "One-Time Buyer").otherwise("Repeat Buyer").alias("Buyer_Type")
    ).agg(F.count(F.lit(1)).alias("Customer_Count"))
    everyone = F.sum("Customer_Count").over(Window.partitionBy())
    return kinds.select("Buyer_Type", "Customer_Count", (F.col("Customer_Count") / everyone).alias("Share_of_Base"))


def payment_type_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment type: paid value, distinct paying orders and all orders.

    ``__all`` is the order count of the headers, a scalar subquery that Spark
    runs once and inlines as a constant.
    """
    all_orders = orders.agg(F.count(F.lit(1))).scalar()
    return payments.groupBy("payment_type").agg(
        F.sum("payment_value").cast(MONEY_SUM).alias("Total_Volume"),
        F.countDistinct("order_id").alias("__orders"),
    ).withColumn("__all", all_orders)


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid value and share of all orders per payment type, largest value first.

    An order paying with two types counts under both, so shares can total
    more than 1; payments of orders missing from the headers still count.
    """
    return (
        payment_type_orders(payments, orders)
        .select(
            "payment_type",
            "Total_Volume",
            F.try_divide(F.col("__orders").cast("double"), F.col("__all").cast("double")).alias("Order_Share"),
        )
        .orderBy(F.col("Total_Volume").desc_nulls_last(), F.col("payment_type").asc_nulls_first())
    )


def freight_ratio(m: DataFrame, n: int = 10, min_rows: int = 500) -> DataFrame:
    """Categories where freight is the largest share of item price.

    Each row's freight/GMV is cut to 6 decimals, the mean over rows is cut to
    6 decimals, then shown as a percentage rounded to one decimal.  It is a
    mean of row ratios, not a ratio of sums.
    """
    micro = ratio_truncated("total_freight", "gmv", 6)
    rows = F.count(F.lit(1))
    mean_micro = F.call_function("div", F.sum(micro), rows)
    tenths = ratio_round_half_up(mean_micro, F.lit(1000), 0)
    return (
        _delivered(m)
        .where(F.col("gmv") > 0)
        .groupBy("category_name")
        .agg(scale_down(tenths, 1).cast(T.DecimalType(5, 1)).alias("Avg_Freight_Pct_Of_Price"), rows.alias("__rows"))
        .where(F.col("__rows") > min_rows)
        .orderBy(F.col("Avg_Freight_Pct_Of_Price").desc_nulls_last(), F.col("category_name").asc_nulls_first())
        .limit(n)
        .select("category_name", "Avg_Freight_Pct_Of_Price")
    )


def seller_revenue(items: DataFrame) -> DataFrame:
    """Item revenue per seller id (all statuses; NULL seller is one seller)."""
    return items.groupBy("seller_id").agg(F.sum("price").cast(MONEY_SUM).alias("Revenue"))


def seller_concentration(items: DataFrame, tiles: int = 10) -> DataFrame:
    """Sellers cut into equal-count tiles by revenue; revenue and share per tile.

    The tiles are computed by a distributed global rank, not by a window that
    would gather every seller into one task.
    """
    per_seller = seller_revenue(items)
    tiled = equal_count_tiles(
        per_seller,
        [F.col("Revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_first()],
        tiles,
        "Decile",
    )
    per_tile = tiled.groupBy("Decile").agg(F.sum("Revenue").cast(MONEY_SUM).alias("Total_Revenue"))
    everything = F.sum("Total_Revenue").over(Window.partitionBy())
    return per_tile.select(
        F.col("Decile").cast("int").alias("Decile"),
        "Total_Revenue",
        F.try_divide(F.col("Total_Revenue").cast("double"), everything.cast("double")).alias("Share_of_Total"),
    ).orderBy("Decile")


def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status, largest first."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.col("Count").desc(), F.col("order_status").asc_nulls_first())
    )


def late_delivery_rate(m: DataFrame) -> DataFrame:
    """Share of delivered view rows that arrived after their estimate (one row)."""
    late = F.count_if(F.col("is_late_delivery") == 1)
    return _delivered(m).agg(
        F.try_divide(late.cast("double"), F.count(F.lit(1)).cast("double")).alias("Late_Delivery_Rate")
    )


def logistics_breakdown(m: DataFrame, n: int = 5, exact_avg: bool = False) -> DataFrame:
    """Mean days in approval, packing and transit per buyer state, slowest transit first.

    Each leg counts hour boundaries crossed; the per-state mean of hours is
    truncated to a whole number, then divided by 24 and cut to 6 decimals.
    ``exact_avg`` divides the true mean of hours by 24 instead.
    """

    def leg(start: str, end: str, name: str):
        hours = hours_between(start, end)
        if exact_avg:
            return (F.avg(hours) / 24.0).cast(T.DecimalType(38, 6)).alias(name)
        return hours_to_days(int_avg(hours)).alias(name)

    return (
        _delivered(m)
        .groupBy("customer_state")
        .agg(
            leg("purchase_ts", "approved_ts", "Days_To_Approve"),
            leg("approved_ts", "carrier_ts", "Days_To_Pack"),
            leg("carrier_ts", "delivered_ts", "Days_In_Transit"),
        )
        .orderBy(F.col("Days_In_Transit").desc_nulls_last(), F.col("customer_state").asc_nulls_first())
        .limit(n)
    )


def category_pair_counts(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Item-row pair counts for every pair of different categories bought together.

    Rows are first counted per (order, category), so the self-join pairs the
    categories of an order, not its item rows: the work per order is bounded
    by the square of its distinct categories however large the basket.  Two
    A rows and three B rows add 6.  Categories equal ignoring case are not
    paired; the one whose lower-case form sorts first is Category_A.  The
    counts are combined map-side first (an order with a huge basket shrinks
    to one row per category before it moves), then hash-partitioned by order
    once; both sides of the self-join reuse that shuffle.
    """
    per_order = (
        items.select("order_id", "product_id")
        .join(products_dim.select("product_id", "category_name"), "product_id")
        .groupBy("order_id", "category_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartition("order_id")
    )
    a = per_order.select("order_id", F.col("category_name").alias("Category_A"), F.col("n").alias("n_a"))
    b = per_order.select("order_id", F.col("category_name").alias("Category_B"), F.col("n").alias("n_b"))
    pairs = a.join(b, (a["order_id"] == b["order_id"]) & (F.lower(a["Category_A"]) < F.lower(b["Category_B"])))
    return pairs.groupBy("Category_A", "Category_B").agg(
        F.sum(F.col("n_a") * F.col("n_b")).alias("Times_Bought_Together")
    )


def product_affinity(items: DataFrame, products_dim: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` category pairs most often bought in the same order."""
    return (
        category_pair_counts(items, products_dim)
        .orderBy(F.col("Times_Bought_Together").desc(), F.col("Category_A").asc(), F.col("Category_B").asc())
        .limit(n)
    )


def review_scores_per_order(reviews_dim: DataFrame) -> DataFrame:
    """Per order: sum and count of non-NULL scores over its surviving reviews."""
    return reviews_dim.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("review_score").alias("__score_sum"), F.count("review_score").alias("__score_n")
    )


def seller_item_scores(sellers_dim: DataFrame, items: DataFrame, reviews_dim: DataFrame) -> DataFrame:
    """Per seller of a sellers row: distinct orders and the item-weighted score sums.

    Every item row is paired with all reviews of its order; instead of
    materialising those pairs, each item row takes its order's score sum and
    count, which gives the same mean without multiplying rows.
    """
    known = items.join(sellers_dim.select("seller_id"), "seller_id", "left_semi")
    scored = known.join(review_scores_per_order(reviews_dim), "order_id", "left")
    return scored.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("Orders"),
        F.sum("__score_sum").alias("__s"),
        F.sum("__score_n").alias("__n"),
    )


def seller_segment(orders: str, mean, segment_orders: int, risk: float, star: float):
    busy = F.col(orders) > segment_orders
    return F.when(busy & (mean < risk), "RISK").when(busy & (mean > star), "STAR").otherwise("Normal")


def seller_matrix(
    sellers_dim: DataFrame,
    items: DataFrame,
    reviews_dim: DataFrame,
    n: int = 30,
    min_orders: int = 20,
    segment_orders: int = 50,
    risk: float = 3.0,
    star: float = 4.5,
) -> DataFrame:
    """Busiest sellers with order count, mean review score and a RISK/STAR segment."""
    g = seller_item_scores(sellers_dim, items, reviews_dim)
    mean = F.try_divide(F.col("__s").cast("double"), F.col("__n").cast("double"))
    return (
        g.where(F.col("Orders") > min_orders)
        .select(
            "seller_id",
            "Orders",
            scale_down(ratio_round_half_up("__s", "__n", 2), 2).cast(RATING).alias("Rating"),
            seller_segment("Orders", mean, segment_orders, risk, star).alias("Seller_Segment"),
        )
        .orderBy(F.col("Orders").desc(), F.col("seller_id").asc_nulls_first())
        .limit(n)
    )


def purchase_heatmap(m: DataFrame) -> DataFrame:
    """View rows per weekday name and hour of purchase, busiest first."""
    ts = F.col("purchase_ts")
    return (
        m.groupBy(weekday_name(ts).alias("Day_Of_Week"), F.hour(ts).alias("Hour_Of_Day"))
        .agg(F.count(F.lit(1)).alias("Orders"))
        .orderBy(
            F.col("Orders").desc(), F.col("Day_Of_Week").asc_nulls_first(), F.col("Hour_Of_Day").asc_nulls_first()
        )
    )
