"""Hand-worked cases for the warehouse rules and the analyses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from mercato.operators.tiles import equal_count_tiles
from mercato.plans import analyses as A
from mercato.plans import warehouse as W
from mercato.plans.layers import Layers
from tests.builders import money, raw_tables, table, ts


def test_zip_place_and_centroid(spark):
    geo = table(
        spark,
        "geolocation",
        [
            {"geolocation_zip_code_prefix": "01037", "geolocation_lat": Decimal(1), "geolocation_lng": Decimal(0), "geolocation_city": "a", "geolocation_state": "SP"},
            {"geolocation_zip_code_prefix": "01037", "geolocation_lat": Decimal(2), "geolocation_lng": Decimal(0), "geolocation_city": "a", "geolocation_state": "SP"},
            {"geolocation_zip_code_prefix": "01037", "geolocation_lat": Decimal(6), "geolocation_lng": Decimal(0), "geolocation_city": "b", "geolocation_state": "SP"},
            {"geolocation_zip_code_prefix": None, "geolocation_lat": Decimal(9), "geolocation_city": "z"},
        ],
    )
    row = W.dim_geolocation(geo).collect()
    assert len(row) == 1
    assert (row[0].zip_code, row[0].city, row[0].avg_lat) == ("01037", "a", Decimal("3.000000000000000"))


def test_products_category_fallbacks(spark):
    products = table(
        spark,
        "products",
        [
            {"product_id": "p1", "product_category_name": "cama"},
            {"product_id": "p2", "product_category_name": "sem_traducao"},
            {"product_id": "p3", "product_category_name": None},
        ],
    )
    tr = table(spark, "category_translation", [{"product_category_name": "cama", "product_category_name_english": "bed "}])
    got = {r.product_id: r.category_name for r in W.dim_products(products, tr).collect()}
    assert got == {"p1": "bed ", "p2": "sem_traducao", "p3": "Unknown"}


def test_review_precedence_uses_creation_when_unanswered(spark):
    reviews = table(
        spark,
        "order_reviews",
        [
            {"review_id": "r", "order_id": "o1", "review_score": 5, "review_creation_date": ts("2023-01-01 00:00:00"), "review_answer_timestamp": ts("2023-01-02 00:00:00")},
            {"review_id": "r", "order_id": "o2", "review_score": 1, "review_creation_date": ts("2023-01-03 00:00:00")},
            {"review_id": "r", "order_id": "o2", "review_score": 1, "review_creation_date": ts("2023-01-03 00:00:00")},
        ],
    )
    rows = W.dim_reviews(reviews).collect()
    assert len(rows) == 1 and rows[0].order_id == "o2"


def _order(oid, status="delivered", purchase="2023-01-01 23:59:00", delivered=None, estimate="2023-01-10 00:00:00", cust="c1"):
    return {
        "order_id": oid,
        "customer_id": cust,
        "order_status": status,
        "order_purchase_timestamp": ts(purchase),
        "order_delivered_customer_date": ts(delivered),
        "order_estimated_delivery_date": ts(estimate),
    }


def test_order_fact_rules(spark):
    orders = table(
        spark,
        "order_headers",
        [
            _order("noitems", delivered="2023-01-02 00:01:00"),
            _order("before", purchase="2023-01-05 10:00:00", delivered="2023-01-05 09:00:00"),
            _order("late0", purchase="2023-01-01 08:00:00", delivered="2023-01-10 09:00:00"),
            _order("gone", status="unavailable"),
        ],
    )
    customers = table(spark, "customers", [{"customer_id": "c1", "customer_unique_id": "p1", "customer_state": "SP"}])
    items = table(spark, "order_items", [{"order_id": "late0", "order_item_id": 1, "price": money(10), "freight_value": money(2)}])
    got = {r.order_id: r for r in W.fact_orders(orders, customers, items).collect()}
    assert (got["noitems"].total_order_value, got["noitems"].items_count, got["noitems"].actual_lead_time_days) == (Decimal("0.00"), 0, 1)
    assert got["before"].actual_lead_time_days is None
    assert (got["late0"].is_late_delivery, got["late0"].delivery_gap_days) == (1, 0)
    assert (got["gone"].is_canceled, got["gone"].is_delivered, got["gone"].customer_state) == (1, 0, "SP")


def _view_tables(spark, reviews):
    return raw_tables(
        spark,
        order_headers=[_order("o1", delivered="2023-01-05 10:00:00")],
        customers=[{"customer_id": "c1", "customer_unique_id": "p1", "customer_state": "SP"}],
        order_items=[
            {"order_id": "o1", "order_item_id": 1, "product_id": "pa", "price": money(50), "freight_value": money(5)},
            {"order_id": "o1", "order_item_id": 2, "product_id": "pb", "price": money(50), "freight_value": money(5)},
        ],
        products=[{"product_id": "pa", "product_category_name": "A"}, {"product_id": "pb", "product_category_name": "B"}],
        order_reviews=reviews,
    )


def test_view_repeats_orders_with_two_reviews(spark):
    reviews = [
        {"review_id": "r1", "order_id": "o1", "review_score": 5, "review_creation_date": ts("2023-01-06 00:00:00")},
        {"review_id": "r2", "order_id": "o1", "review_score": 1, "review_creation_date": ts("2023-01-07 00:00:00")},
    ]
    layers = Layers(_view_tables(spark, reviews))
    view = layers.order_metrics
    assert view.count() == 2
    assert A.top_categories(view).first().Total_Revenue == Decimal("200.00")
    one = layers.order_metrics_one_review.collect()
    assert len(one) == 1 and one[0].review_score == 1 and one[0].category_name == "A"
    assert A.top_categories_per_order(layers.order_metrics_one_review).first().Total_Revenue == Decimal("100.00")


def _delivered_rows(spark, states_rates):
    """order_metrics-like rows: per state, (rows, late rows)."""
    rows = []
    for state, (n, late) in states_rates.items():
        for i in range(n):
            rows.append((f"{state}{i}", "delivered", state, 1 if i < late else 0, 10))
    return spark.createDataFrame(rows, "order_id string, order_status string, customer_state string, is_late_delivery int, actual_lead_time_days int")


def test_state_ranking_by_text_and_by_number(spark):
    m = _delivered_rows(spark, {"AA": (200, 18), "BB": (200, 46), "CC": (100, 90)})  # 9%, 23%, CC has exactly 100 rows
    by_text = [r.customer_state for r in A.delivery_by_state(m).collect()]
    by_number = [r.customer_state for r in A.delivery_by_state_worst(m).collect()]
    assert by_text == ["AA", "BB"]
    assert by_number == ["BB", "AA"]


def test_speed_bands(spark):
    rows = [(f"o{d}", "delivered", d, 4) for d in (5, 6, 20, 21)]
    m = spark.createDataFrame(rows, "order_id string, order_status string, actual_lead_time_days int, review_score int")
    got = {r.Delivery_Speed_Bucket: r.Orders for r in A.speed_vs_review(m).collect()}
    assert got == {"0-5 Days (Fast)": 1, "6-10 Days (Normal)": 1, "11-20 Days (Slow)": 1, "20+ Days (Critical)": 1}


def test_repeat_buyer_across_accounts(spark):
    customers = table(spark, "customers", [{"customer_id": "c1", "customer_unique_id": "p"}, {"customer_id": "c2", "customer_unique_id": "p"}])
    orders = table(spark, "order_headers", [_order("o1", cust="c1"), _order("o2", status="canceled", cust="c2")])
    got = A.customer_retention(customers, orders).collect()
    assert [(r.Buyer_Type, r.Customer_Count, r.Share_of_Base) for r in got] == [("Repeat Buyer", 1, 1.0)]


def test_payment_types_share_one_order(spark):
    orders = table(spark, "order_headers", [_order("o1")])
    payments = table(
        spark,
        "order_payments",
        [
            {"order_id": "o1", "payment_type": "credit_card", "payment_value": money(70)},
            {"order_id": "o1", "payment_type": "voucher", "payment_value": money(20)},
            {"order_id": "o1", "payment_type": "voucher", "payment_value": money(10)},
        ],
    )
    got = [(r.payment_type, r.Order_Share) for r in A.payment_mix(payments, orders).collect()]
    assert got == [("credit_card", 1.0), ("voucher", 1.0)]


def test_freight_ratio_is_mean_of_row_ratios(spark):
    rows = [("o1", "delivered", "X", money(10), money(10)), ("o2", "delivered", "X", money(100), money(10))]
    m = spark.createDataFrame(rows, "order_id string, order_status string, category_name string, gmv decimal(20,2), total_freight decimal(20,2)")
    assert A.freight_ratio(m, min_rows=0).first().Avg_Freight_Pct_Of_Price == Decimal("55.0")


def test_seller_tiles_match_ntile(spark):
    items = spark.createDataFrame(
        [(f"s{i:02d}", money(100 - i)) for i in range(23)], "seller_id string, price decimal(10,2)"
    )
    tiles = A.seller_concentration(items)
    per_seller = A.seller_revenue(items)
    tiled = equal_count_tiles(per_seller, [F.col("Revenue").desc(), F.col("seller_id")], 10, "t")
    sizes = [r[1] for r in tiled.groupBy("t").count().orderBy("t").collect()]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert tiles.count() == 10


def test_affinity_counts_item_row_pairs(spark):
    items = table(
        spark,
        "order_items",
        [{"order_id": "o", "order_item_id": i, "product_id": p} for i, p in enumerate(["a1", "a2", "b1", "b2", "b3"], 1)],
    )
    products = W.dim_products(
        table(spark, "products", [{"product_id": p, "product_category_name": p[0].upper()} for p in ["a1", "a2", "b1", "b2", "b3"]]),
        table(spark, "category_translation", []),
    )
    got = A.product_affinity(items, products).collect()
    assert [(r.Category_A, r.Category_B, r.Times_Bought_Together) for r in got] == [("A", "B", 6)]


def test_seller_rating_weighs_item_rows(spark):
    sellers = table(spark, "sellers", [{"seller_id": "s"}])
    items = table(
        spark,
        "order_items",
        [
            {"order_id": "o1", "order_item_id": 1, "seller_id": "s"},
            {"order_id": "o1", "order_item_id": 2, "seller_id": "s"},
            {"order_id": "o1", "order_item_id": 3, "seller_id": "s"},
            {"order_id": "o2", "order_item_id": 1, "seller_id": "s"},
        ],
    )
    reviews = table(spark, "order_reviews", [{"review_id": "r1", "order_id": "o1", "review_score": 5}, {"review_id": "r2", "order_id": "o2", "review_score": 1}])
    row = A.seller_matrix(sellers, items, reviews, min_orders=0).first()
    assert (row.Orders, row.Rating, row.Seller_Segment) == (2, Decimal("4.00"), "Normal")


def test_seller_segments_at_the_edges(spark):
    def seller(name, orders, score):
        return [({"order_id": f"{name}{i}", "order_item_id": 1, "seller_id": name}, {"review_id": f"r{name}{i}", "order_id": f"{name}{i}", "review_score": score}) for i in range(orders)]

    pairs = seller("risk", 51, 2) + seller("edge", 50, 2) + seller("star", 51, 5)
    items = table(spark, "order_items", [p[0] for p in pairs])
    reviews = table(spark, "order_reviews", [p[1] for p in pairs])
    sellers = table(spark, "sellers", [{"seller_id": s} for s in ("risk", "edge", "star")])
    got = {r.seller_id: r.Seller_Segment for r in A.seller_matrix(sellers, items, reviews).collect()}
    assert got == {"risk": "RISK", "edge": "Normal", "star": "STAR"}
    got = {r.seller_id: r.Seller_Segment for r in A.seller_matrix(sellers, items, reviews, star=5.0).collect()}
    assert got["star"] == "Normal"


def test_exact_average_variants(spark):
    rows = [("o1", "delivered", "SP", 0, 4, 4, None, None, None, None), ("o2", "delivered", "SP", 0, 5, 5, None, None, None, None)]
    m = spark.createDataFrame(
        rows,
        "order_id string, order_status string, customer_state string, is_late_delivery int, "
        "actual_lead_time_days int, review_score int, purchase_ts timestamp_ntz, approved_ts timestamp_ntz, "
        "carrier_ts timestamp_ntz, delivered_ts timestamp_ntz",
    )
    assert A.delivery_by_state(m, min_rows=0).first().Avg_Days_To_Deliver == Decimal("4.0")
    assert A.delivery_by_state(m, min_rows=0, exact_avg=True).first().Avg_Days_To_Deliver == Decimal("4.5")
    assert A.speed_vs_review(m).first().Avg_Review_Score == Decimal("4.00")
    assert A.speed_vs_review(m, exact_avg=True).first().Avg_Review_Score == Decimal("4.50")


def test_double_translation_fails_the_product_key(spark):
    import pytest

    from mercato.operators.checks import DataCheckError, require_key

    products = table(spark, "products", [{"product_id": "p1", "product_category_name": "cama"}])
    tr = table(
        spark,
        "category_translation",
        [
            {"product_category_name": "cama", "product_category_name_english": "bed"},
            {"product_category_name": "cama", "product_category_name_english": "bedding"},
        ],
    )
    with pytest.raises(DataCheckError):
        require_key(W.dim_products(products, tr), "dim_products", ["product_id"])


def test_empty_table_still_has_an_audit_row(spark):
    from mercato.operators.checks import load_audit

    tables = {
        "order_items": table(spark, "order_items", [{"order_id": "o", "order_item_id": 1}]),
        "order_payments": table(spark, "order_payments", []),
    }
    got = [(r.Table_Name, r.Row_Count, r.Status) for r in load_audit(tables).collect()]
    assert got == [("order_items", 1, "OK"), ("order_payments", 0, "EMPTY - CHECK IMPORT")]
