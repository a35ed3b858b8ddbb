"""One entry function per named job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the raw tables (``<name>.parquet``).  Jobs
that build warehouse tables store them in the table store of that input
(``mercato.session.dataset_store_root``) after checking their keys, and
return the stored table; analyses return lazy DataFrames for the caller to
collect or write.  Parameters keep the published defaults; callers that want
others use the functions in ``mercato.plans`` directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.checks import require_key
from mercato.plans import analyses as A
from mercato.plans import estimates as E
from mercato.plans import insights as I
from mercato.plans import models as ML
from mercato.plans import networks as N
from mercato.plans import quality as Q
from mercato.plans import backlog, baskets, buyers, payments, places, refresh, reports, sellers
from mercato.plans import warehouse as W
from mercato.plans.layers import Layers
from mercato.plans.metrics import latest_review_per_order
from mercato.session import dataset_store_root
from mercato.streaming import jobs as S
from mercato.sources.catalog import published_objects
from mercato.sources.raw import RawTables, csv_exports, load_csv_as_text
from mercato.sources.schemas import RAW_TABLES
from mercato.sources.store import TableStore


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(RawTables(spark, data_dir))


def warehouse_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Table store of the warehouse built from ``data_dir``."""
    return TableStore(spark, os.path.join(dataset_store_root(spark, data_dir), "dwh"))


def _store_keyed(spark: SparkSession, data_dir: str, name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Store ``df`` as warehouse table ``name`` once its key is non-NULL and unique."""
    store = warehouse_store(spark, data_dir)
    return store.write(
        name, df, validate=lambda stored: require_key(stored, name, keys), partition=refresh.storage_partition(name)
    )


# --- zip places, dimensions and facts ------------------------------------------


def zip_modal_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city and state pair each zip prefix's location rows name most often."""
    return W.zip_modal_place(RawTables(spark, data_dir)["geolocation"])


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean coordinates of each zip prefix over all its location rows."""
    return W.zip_centroids(RawTables(spark, data_dir)["geolocation"])


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the zip dimension: one place and one centroid per zip prefix."""
    return _store_keyed(spark, data_dir, "dim_geolocation", _layers(spark, data_dir).dim_geolocation, ("zip_code",))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the product dimension with English category names."""
    return _store_keyed(spark, data_dir, "dim_products", _layers(spark, data_dir).dim_products, ("product_id",))


def dim_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the review dimension: the latest version of each review id."""
    return _store_keyed(spark, data_dir, "dim_reviews", _layers(spark, data_dir).dim_reviews, ("review_id",))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the buyer-account dimension (account id and person id)."""
    return _store_keyed(spark, data_dir, "dim_customer", _layers(spark, data_dir).dim_customer, ("customer_id",))


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the seller dimension."""
    return _store_keyed(spark, data_dir, "dim_sellers", _layers(spark, data_dir).dim_sellers, ("seller_id",))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the order fact: totals, delivery measures, flags, buyer place."""
    return _store_keyed(spark, data_dir, "fact_orders", _layers(spark, data_dir).fact_orders, ("order_id",))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the item fact keyed on (order, item number)."""
    return _store_keyed(
        spark, data_dir, "fact_order_items", _layers(spark, data_dir).fact_order_items, ("order_id", "order_item_id")
    )


def order_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item value, freight and item rows per order id of the items."""
    return W.order_financials(RawTables(spark, data_dir)["order_items"])


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's category, taken from its most expensive item."""
    return _layers(spark, data_dir).primary_category


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-metrics view, also published as the temporary view ``order_metrics``."""
    view = _layers(spark, data_dir).order_metrics
    view.createOrReplaceTempView("order_metrics")
    return view


def order_metrics_one_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-metrics view with one row per order, also published as a temporary view."""
    view = _layers(spark, data_dir).order_metrics_one_review
    view.createOrReplaceTempView("order_metrics_one_review")
    return view


# --- business analyses -----------------------------------------------------------


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary categories of delivered orders ranked by revenue, with orders and rating."""
    return A.top_categories(_layers(spark, data_dir).order_metrics_categorised)


def top_categories_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top categories with each order counted once and an exact mean score."""
    return A.top_categories_per_order(_layers(spark, data_dir).order_metrics_one_review_categorised)


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per buyer state, ranked by the rate's text."""
    return A.delivery_by_state(_layers(spark, data_dir).order_metrics)


def delivery_by_state_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer states with the highest numeric late-delivery rate."""
    return A.delivery_by_state_worst(_layers(spark, data_dir).order_metrics)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue per purchase month, newest first."""
    return A.monthly_sales(_layers(spark, data_dir).order_metrics_lean)


def speed_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores across delivery-time bands, to show what slow delivery costs."""
    return A.speed_vs_review(_layers(spark, data_dir).order_metrics_lean)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time against repeat buyers (persons), with counts and shares."""
    raw = RawTables(spark, data_dir)
    return A.customer_retention(raw["customers"], raw["order_headers"])


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid value and share of orders per payment type."""
    raw = RawTables(spark, data_dir)
    return A.payment_mix(raw["order_payments"], raw["order_headers"])


def freight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories where freight weighs most against item price."""
    return A.freight_ratio(_layers(spark, data_dir).order_metrics_categorised)


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and share of each tenth of sellers ranked by revenue."""
    return A.seller_concentration(RawTables(spark, data_dir)["order_items"])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status, to size cancellations and stuck orders."""
    return A.status_counts(RawTables(spark, data_dir)["order_headers"])


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered order rows that arrived after their estimate."""
    return A.late_delivery_rate(_layers(spark, data_dir).order_metrics_lean)


def logistics_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in approval, packing and transit per buyer state, slowest transit first."""
    return A.logistics_breakdown(_layers(spark, data_dir).order_metrics)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs most often bought in the same order."""
    layers = _layers(spark, data_dir)
    return A.product_affinity(layers.fact_order_items, layers.dim_products)


def seller_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest sellers with order count, rating and a risk or star segment."""
    layers = _layers(spark, data_dir)
    return A.seller_matrix(layers.dim_sellers, layers.fact_order_items, layers.review_scores)


def purchase_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per weekday and hour of purchase, for timing campaigns."""
    return A.purchase_heatmap(_layers(spark, data_dir).order_metrics_lean)


# --- further warehouse tables ----------------------------------------------------------


def fact_order_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store per-order item value, freight, payments and their balance."""
    raw = RawTables(spark, data_dir)
    built = W.fact_order_financials(raw["order_headers"], raw["order_items"], raw["order_payments"])
    return _store_keyed(spark, data_dir, "fact_order_financials", built, ("order_id",))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one review per order (the latest) with sentiment and a comment flag."""
    built = W.fact_reviews(RawTables(spark, data_dir)["order_reviews"])
    return warehouse_store(spark, data_dir).write("fact_reviews", built)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the calendar from the first to the last purchase date."""
    built = W.dim_date(RawTables(spark, data_dir)["order_headers"])
    return _store_keyed(spark, data_dir, "dim_date", built, ("date_key",))


# --- further analyses -------------------------------------------------------------------


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, revenue, freight, orders and lead time per seller-state to buyer-state flow."""
    layers = _layers(spark, data_dir)
    return I.state_flow_matrix(layers.fact_order_items, layers.dim_sellers, layers.fact_orders)


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller-to-buyer distance and freight per state pair."""
    layers = _layers(spark, data_dir)
    raw = layers.raw
    return I.seller_customer_distance(
        raw["order_items"], raw["sellers"], raw["customers"], raw["order_headers"], layers.dim_geolocation
    )


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue per category and month, with the category's share of the month."""
    layers = _layers(spark, data_dir)
    measures, categories = layers.categorised_measures
    return I.category_monthly_trend(measures, categories)


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue per calendar month with month-over-month growth."""
    return I.monthly_sales_growth(_layers(spark, data_dir).fact_orders_measures)


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long reviews wait for an answer, per score."""
    return I.review_response_time(_layers(spark, data_dir).dim_reviews)


def payment_installments_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, orders and value per payment type and installment count."""
    return I.payment_installments_profile(RawTables(spark, data_dir)["order_payments"])


def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase month and status, with each status's share of the month."""
    return I.order_status_by_month(RawTables(spark, data_dir)["order_headers"])


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller scorecard, also published as the temporary view ``seller_scorecard``."""
    layers = _layers(spark, data_dir)
    view = I.seller_scorecard(layers.dim_sellers, layers.fact_order_items, layers.fact_orders_measures, layers.review_scores)
    view.createOrReplaceTempView("seller_scorecard")
    return view


def delivery_estimate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders that arrived within their estimate, per buyer state and estimate length."""
    return I.delivery_estimate_calibration(_layers(spark, data_dir).fact_orders)


def category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows, revenue and review scores per category and price band."""
    layers = _layers(spark, data_dir)
    scores = latest_review_per_order(layers.review_scores).join(layers.raw["order_headers"].select("order_id"), "order_id", "left_semi")
    return I.category_price_bands(layers.raw["order_items"], layers.dim_products, scores)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person profile, also published as the temporary view ``customer_360``."""
    layers = _layers(spark, data_dir)
    view = I.customer_360(
        layers.raw["customers"],
        layers.fact_orders_measures,
        latest_review_per_order(layers.review_scores),
    )
    view.createOrReplaceTempView("customer_360")
    return view


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and money scores (1-5) per buying person."""
    layers = _layers(spark, data_dir)
    return I.customer_rfm_segments(layers.raw["customers"], layers.fact_orders_measures)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly buyer cohorts and the share of each still buying in later months."""
    raw = RawTables(spark, data_dir)
    return I.cohort_retention(raw["customers"], raw["order_headers"])


def payment_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment mix as display text, exported as a CSV report; returns the report."""
    raw = RawTables(spark, data_dir)
    report = reports.payment_mix_report(raw["order_payments"], raw["order_headers"])
    folder = refresh.new_run_folder(os.path.join(dataset_store_root(spark, data_dir), "reports"), "payment_mix")
    reports.export_csv(report, folder)
    return report


# --- data quality -------------------------------------------------------------------------


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated values of the declared keys in the raw tables."""
    return Q.all_key_violations(RawTables(spark, data_dir))


def column_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than the declared widths of the raw schema."""
    return Q.all_width_violations(RawTables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per parent reference that find no parent row."""
    return Q.all_orphan_references(RawTables(spark, data_dir))


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous orders, written to the quarantine table ``order_timeline_anomalies``."""
    found = Q.order_timeline_anomalies(RawTables(spark, data_dir)["order_headers"])
    return _quarantine(spark, data_dir).write("order_timeline_anomalies", found)


def zip_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far-off geolocation rows, written to the quarantine table ``zip_outlier_points``."""
    found = Q.zip_outlier_points(RawTables(spark, data_dir)["geolocation"])
    return _quarantine(spark, data_dir).write("zip_outlier_points", found)


def _quarantine(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, os.path.join(dataset_store_root(spark, data_dir), "quarantine"))


# --- estimates and samples -------------------------------------------------------------------


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct persons per buyer state (HyperLogLog++)."""
    return E.approx_distinct_buyers_by_state(RawTables(spark, data_dir)["customers"])


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per buyer state."""
    return E.approx_lead_time_quantiles(I.lead_time_rows(_layers(spark, data_dir).fact_orders))


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all item rows, with exact counts."""
    return E.heavy_sellers(RawTables(spark, data_dir)["order_items"])


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% sample of orders from every status, at least one each."""
    return E.stratified_order_sample(RawTables(spark, data_dir)["order_headers"])


# --- graphs --------------------------------------------------------------------------------------


def category_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centrality of categories in the co-purchase graph."""
    layers = _layers(spark, data_dir)
    return N.category_pagerank(layers.fact_order_items, layers.dim_products)


def seller_buyer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of sellers and persons linked by purchases."""
    raw = RawTables(spark, data_dir)
    return N.seller_buyer_components(raw["customers"], raw["order_headers"], raw["order_items"])


# --- loads, builds and report packs -----------------------------------------------------------


def raw_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Table store of the raw tables loaded from ``data_dir``."""
    return TableStore(spark, os.path.join(dataset_store_root(spark, data_dir), "raw"))


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and store the nine raw tables; report the load audit."""
    return refresh.load_raw_tables(RawTables(spark, data_dir), raw_store(spark, data_dir))


def load_csv_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load the nine CSV exports (``<name>.csv``) of ``exports_dir`` as raw tables; report rows, NULLs and characters.

    Nothing is stored if a file lacks a declared column, a value breaks its
    type or width, or a key is NULL or repeated.
    """
    return refresh.load_csv_exports(csv_exports(spark, exports_dir), raw_store(spark, exports_dir))


def export_type_violations(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Values in the CSV exports of ``exports_dir`` that do not fit the declared type of their column."""
    return Q.column_type_violations({name: load_csv_as_text(spark, os.path.join(exports_dir, f"{name}.csv"), name) for name in RAW_TABLES})


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the seven warehouse tables; report their row counts."""
    return refresh.build_warehouse(RawTables(spark, data_dir), warehouse_store(spark, data_dir))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and publish it in the schema ``dwh``; report what another session sees there."""
    build_warehouse(spark, data_dir)
    names = refresh.publish_warehouse(warehouse_store(spark, data_dir))
    return published_objects(spark.newSession(), "dwh", names)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build again after a possibly stopped run; equals one clean run."""
    return refresh.rebuild(RawTables(spark, data_dir), raw_store(spark, data_dir), warehouse_store(spark, data_dir))


def business_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then export the fourteen formatted reports from it."""
    build_warehouse(spark, data_dir)
    layers = Layers.from_store(RawTables(spark, data_dir), warehouse_store(spark, data_dir))
    out = refresh.new_run_folder(os.path.join(dataset_store_root(spark, data_dir), "reports"), "pack")
    return refresh.business_report_pack(layers, out)


# --- baskets, backlog and places ------------------------------------------------------------------


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought together with each product."""
    return baskets.frequently_bought_together(RawTables(spark, data_dir)["order_items"])


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders waiting for approval, for the carrier or in transit at the end of every day."""
    return backlog.daily_order_backlog(RawTables(spark, data_dir)["order_headers"])


def clean_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean name for every spelling of a city in the buyer, seller and location tables."""
    raw = RawTables(spark, data_dir)
    return places.clean_city_names(raw["customers"], raw["sellers"], raw["geolocation"])


def person_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each person's addresses as dated periods."""
    raw = RawTables(spark, data_dir)
    built = places.person_address_history(raw["customers"], raw["order_headers"])
    return _store_keyed(spark, data_dir, "person_address_history", built, ("customer_unique_id", "period_no"))


# --- streaming ----------------------------------------------------------------------------------

# Layout version of the stream folders; a change of a stream's plan gets a new
# folder instead of an incompatible checkpoint.
STREAM_LAYOUT = "v1"


def stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Checkpoint, result store and sink folders of stream ``name`` over ``data_dir``."""
    return os.path.join(dataset_store_root(spark, data_dir), "streams", STREAM_LAYOUT, name)


def streaming_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order counts per status as order rows stream in."""
    root = stream_folder(spark, data_dir, "status_counts")
    store = TableStore(spark, os.path.join(root, "tables"))
    S.status_counts_stream(S.stream_table(spark, data_dir, "order_headers"), store, os.path.join(root, "checkpoint"))
    return store.read("status_counts")


def streaming_hourly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue per purchase hour as item rows stream in and join their orders."""
    root = stream_folder(spark, data_dir, "hourly_gmv")
    store = TableStore(spark, os.path.join(root, "tables"))
    S.hourly_gmv_stream(
        S.stream_table(spark, data_dir, "order_items"),
        S.static_orders(spark, data_dir),
        store,
        os.path.join(root, "checkpoint"),
    )
    return S.hourly_gmv(store)


def streaming_seller_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running item revenue per seller and purchase day as item rows stream in."""
    root = stream_folder(spark, data_dir, "seller_daily_revenue")
    store = TableStore(spark, os.path.join(root, "tables"))
    S.seller_daily_revenue_stream(
        S.stream_table(spark, data_dir, "order_items"),
        S.static_orders(spark, data_dir),
        store,
        os.path.join(root, "checkpoint"),
    )
    return S.seller_daily_revenue(store)


def streaming_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the review dimension current as review rows stream in."""
    root = stream_folder(spark, data_dir, "review_upsert")
    store = TableStore(spark, os.path.join(root, "tables"))
    S.review_upsert_stream(S.stream_table(spark, data_dir, "order_reviews"), store, os.path.join(root, "checkpoint"))
    return store.read("dim_reviews")


def streaming_late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per late delivered order as order rows stream in."""
    root = stream_folder(spark, data_dir, "late_delivery_alerts")
    sink = os.path.join(root, "alerts")
    S.late_delivery_alert_stream(
        S.stream_table(spark, data_dir, "order_headers"), sink, os.path.join(root, "checkpoint")
    )
    return S.read_alerts(spark, sink)


# --- models -----------------------------------------------------------------------------------------


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return refresh.new_run_folder(os.path.join(dataset_store_root(spark, data_dir), "models", name), "fit")


def _basket(layers: Layers) -> DataFrame:
    raw = layers.raw
    return ML.basket_features(raw["order_items"], raw["sellers"], raw["products"])


def review_detractor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict detractor reviews from the delivery experience (trained on earlier orders)."""
    layers = _layers(spark, data_dir)
    return ML.review_detractor_model(
        layers.fact_orders_measures,
        latest_review_per_order(layers.review_scores),
        _model_path(spark, data_dir, "review_detractor"),
    )


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at purchase time whether a delivery will be late."""
    layers = _layers(spark, data_dir)
    return ML.late_delivery_model(layers.fact_orders, _basket(layers), _model_path(spark, data_dir, "late_delivery"))


def delivery_days_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery days from where an order ships and goes."""
    layers = _layers(spark, data_dir)
    return ML.delivery_days_regression(
        layers.fact_orders, _basket(layers), _model_path(spark, data_dir, "delivery_days")
    )


def review_text_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify review text into low, mid and high score bands."""
    layers = _layers(spark, data_dir)
    return ML.review_text_score_model(layers.dim_reviews, _model_path(spark, data_dir, "review_text"))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the coming six months, learnt from the months before."""
    return ML.monthly_revenue_forecast(_layers(spark, data_dir).fact_orders_measures, model_path=_model_path(spark, data_dir, "monthly_revenue"))


def buyer_zone_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery zones from buyer zip centroids weighted by orders."""
    layers = _layers(spark, data_dir)
    return ML.buyer_zone_clustering(
        layers.fact_orders, layers.dim_geolocation, model_path=_model_path(spark, data_dir, "buyer_zones")
    )


# --- further analyses of our own ------------------------------------------------------------


def route_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and delay per seller-state to buyer-state route."""
    layers = _layers(spark, data_dir)
    return I.route_lateness(layers.fact_order_items, layers.dim_sellers, layers.fact_orders)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first to second order per cohort month."""
    raw = RawTables(spark, data_dir)
    return I.repeat_purchase_interval(raw["customers"], raw["order_headers"])


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review quality per primary category, each order once."""
    return I.review_score_by_category(_layers(spark, data_dir).order_metrics_one_review_categorised)


def freight_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight per item and share of price by shipping distance band."""
    layers = _layers(spark, data_dir)
    raw = layers.raw
    return I.freight_by_distance_band(
        raw["order_items"], raw["sellers"], raw["customers"], raw["order_headers"], layers.dim_geolocation
    )


def payment_gap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from value plus freight, for reconciliation."""
    raw = RawTables(spark, data_dir)
    financials = W.fact_order_financials(raw["order_headers"], raw["order_items"], raw["order_payments"])
    return I.payment_gap_orders(financials, raw["order_payments"])


def seller_response_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: reviews, share with comments and hours to answer."""
    layers = _layers(spark, data_dir)
    return I.seller_response_quality(layers.fact_order_items, layers.dim_sellers, layers.dim_reviews)


def item_payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what each payment type paid for each item, once it adds up to all payments."""
    raw = RawTables(spark, data_dir)
    received = raw["order_payments"]
    split = payments.item_payment_split(raw["order_items"], received)
    return warehouse_store(spark, data_dir).write("item_payments", split, validate=lambda stored: payments.require_all_money(stored, received))


def seller_history_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each order's sellers with their record as it stood at the purchase."""
    raw = RawTables(spark, data_dir)
    history = sellers.seller_history_at_purchase(raw["order_headers"], raw["order_items"], raw["order_reviews"])
    return _store_keyed(spark, data_dir, "seller_history", history, ("order_id", "seller_id"))


def seller_loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and buyers that would go with each seller."""
    raw = RawTables(spark, data_dir)
    return sellers.seller_loss_exposure(raw["order_items"], raw["order_headers"], raw["customers"])


def win_back_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every one-time buyer with the category to offer next."""
    layers = _layers(spark, data_dir)
    return buyers.win_back_offers(layers.raw["customers"], layers.raw["order_headers"], layers.primary_category)


def parcel_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of parcels still on the way after each number of days, per buyer state."""
    return buyers.parcel_arrival_curve(_layers(spark, data_dir).fact_orders)


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set complaining reviews apart from content ones."""
    return buyers.complaint_words(_layers(spark, data_dir).dim_reviews)
