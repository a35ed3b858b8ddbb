"""Full and incremental refresh of the raw and warehouse tables.

* ``load_raw_tables``: read the nine raw tables with declared types, reject
  bad widths and keys before anything is stored, store them, report an audit.
* ``build_warehouse``: rebuild the seven warehouse tables, each stored only
  after its key is checked non-NULL and unique.
* ``rebuild``: both, rerunnable after a run that stopped at any point.
* ``build_order_facts`` / ``merge_order_batch``: keep the order fact current
  by adding later batches beside it, without rewriting a stored order.
* ``business_report_pack``: publish the view, run the fourteen analyses and
  export each as a formatted CSV report.

All stores go through ``TableStore``: a table only changes when its new
snapshot is complete and validated, so a stopped or failed run leaves every
reader on the previous, whole version.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import month_key
from mercato.operators.checks import DataCheckError, content_audit, load_audit, require_key, require_widths
from mercato.plans import analyses as A
from mercato.plans import warehouse as W
from mercato.plans.layers import Layers
from mercato.plans.metrics import ORDER_METRICS_VIEW
from mercato.plans.reports import REPORT_FORMATS, export_csv, format_columns
from mercato.sources.catalog import is_published, register_table, table_folder
from mercato.sources.raw import RawTables
from mercato.sources.schemas import COLUMN_WIDTHS, RAW_KEYS, RAW_TABLES
from mercato.sources.store import TableStore

# Stored name and key of each warehouse table, with its name in the row-count report.
WAREHOUSE_KEYS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("dim_geolocation", "Geolocation", ("zip_code",)),
    ("dim_products", "Products", ("product_id",)),
    ("dim_reviews", "Reviews", ("review_id",)),
    ("dim_customer", "Customers", ("customer_id",)),
    ("dim_sellers", "Sellers", ("seller_id",)),
    ("fact_orders", "Fact_Orders", ("order_id",)),
    ("fact_order_items", "Fact_Items", ("order_id", "order_item_id")),
)


ITEM_BUCKETS = 64


def _order_month():
    return F.coalesce(month_key("order_purchase_timestamp"), F.lit("none"))


def _item_bucket():
    return F.pmod(F.xxhash64("order_id"), F.lit(ITEM_BUCKETS))


def storage_partition(name: str):
    """How warehouse table ``name`` is laid out in the store (None: one folder)."""
    if name == "fact_orders":
        return _order_month()
    if name == "fact_order_items":
        return _item_bucket()
    return None


def load_raw_tables(raw: RawTables, store: TableStore) -> DataFrame:
    """Check and store the nine raw tables; return the load audit.

    Each input is read once, into an uncommitted snapshot.  Width and key
    rules are then checked on the snapshots (reading only the columns they
    need); only if every table passes are all nine committed, so a bad value
    anywhere stores nothing.  The audit counts the stored tables.
    """
    return load_audit(store_raw_tables(raw, store))


def load_csv_exports(raw: RawTables, store: TableStore) -> DataFrame:
    """Check and store the nine raw tables of a CSV export; return an audit of rows, NULLs and characters."""
    return content_audit(store_raw_tables(raw, store))


def store_raw_tables(raw: RawTables, store: TableStore) -> dict[str, DataFrame]:
    """Store the nine raw tables if all keep the declared widths and keys, or none of them."""
    staged = {name: store.stage(name, raw[name]) for name in RAW_TABLES}
    for name, (_, _, snap) in staged.items():
        require_widths(snap, name, COLUMN_WIDTHS.get(name, {}))
        if name in RAW_KEYS:
            require_key(snap, name, RAW_KEYS[name])
    return {name: store.commit_staged(name, handle) for name, handle in staged.items()}


def stored_raw(store: TableStore) -> RawTables:
    """Raw tables as last stored by :func:`load_raw_tables`."""
    return RawTables(store.spark, None, {name: store.read(name) for name in RAW_TABLES})


def build_warehouse(raw: RawTables, store: TableStore) -> DataFrame:
    """Rebuild and store the seven warehouse tables; return their row counts.

    A table whose key check fails raises :class:`DataCheckError` and keeps
    its previous version; tables stored before it keep their new version.
    The order fact is stored by purchase month and the item fact in buckets
    of order ids.  A full build can be followed by :func:`merge_order_batch`.
    Names under which this store's tables are published move to the new
    versions.
    """
    layers = Layers(raw)
    counts = []
    for name, label, keys in WAREHOUSE_KEYS:
        built = getattr(layers, name)
        stored = store.write(
            name, built, validate=lambda df, n=name, k=keys: require_key(df, n, k), partition=storage_partition(name)
        )
        counts.append(stored.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(label).alias("TableName"), "Rows"))
    follow_rebuild(store)
    return reduce(DataFrame.unionByName, counts)


METRICS_VIEW = "vw_order_metrics"


def publish_warehouse(store: TableStore, schema: str = "dwh") -> list[str]:
    """Give the stored warehouse tables and the order-metrics view lasting names in ``schema``; returns the names.

    The view reads the tables and is no copy.  Publishing again moves the names to the newest versions.
    """
    tables = [name for name, _, _ in WAREHOUSE_KEYS]
    for name in tables:
        register_table(store.spark, store, name, schema, storage_partition(name))
    folders = {name: table_folder(store, name) for name in tables}
    store.spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{METRICS_VIEW}` AS {ORDER_METRICS_VIEW.format(**folders)}")
    return [*tables, METRICS_VIEW]


def follow_rebuild(store: TableStore, schema: str = "dwh") -> None:
    """Move published names to the newest versions, if they point into this store."""
    if is_published(store.spark, store, "fact_orders", schema):
        publish_warehouse(store, schema)


def rebuild(raw: RawTables, raw_store: TableStore, warehouse: TableStore) -> DataFrame:
    """Load and build again, ending in the state of one clean run.

    A stopped earlier run can have left uncommitted snapshots (never read),
    or committed some tables and not others; both steps rewrite every table
    from the inputs, so afterwards each table holds exactly this run's rows.
    Rerunning after success commits identical contents again.
    """
    load_raw_tables(raw, raw_store)
    return build_warehouse(stored_raw(raw_store), warehouse)


# --- incremental order fact ------------------------------------------------------

def build_order_facts(store: TableStore, orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Store the item fact (bucketed by order) and the order fact (by purchase month)."""
    store.write("fact_order_items", W.fact_order_items(items), partition=_item_bucket())
    fact = W.fact_orders(orders, customers, items)
    return store.write(
        "fact_orders",
        fact,
        validate=lambda df: require_key(df, "fact_orders", ("order_id",)),
        partition=_order_month(),
    )


def merge_order_batch(store: TableStore, orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Upsert a later batch of raw rows into the stored order and item facts.

    New or changed orders replace those with the same ``order_id``; an order
    whose items arrive in this batch gets its totals recomputed from all its
    stored items.  Only the batch's own items and the orders it affects are
    written, beside what is stored.  The result equals a full rebuild over all
    rows received so far.
    """
    items_all = store.append_versions("fact_order_items", W.fact_order_items(items), ("order_id", "order_item_id"))
    current = store.read("fact_orders")
    affected = orders.select("order_id").union(items.select("order_id")).distinct()
    header_cols = list(W.ORDER_COLUMNS)
    old_headers = current.select(*header_cols).join(orders.select("order_id"), "order_id", "left_anti").join(
        affected, "order_id", "left_semi"
    )
    headers = orders.select(*header_cols).unionByName(old_headers)
    old_buyers = (
        current.join(affected, "order_id", "left_semi")
        .select(
            "customer_id",
            F.lit(None).cast("string").alias("customer_unique_id"),
            F.col("customer_zip").alias("customer_zip_code_prefix"),
            "customer_city",
            "customer_state",
        )
        .where(F.col("customer_id").isNotNull())
        .dropDuplicates(["customer_id"])
        .join(customers.select("customer_id"), "customer_id", "left_anti")
    )
    buyers = customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    ).unionByName(old_buyers)
    financials = W.order_financials(items_all.join(affected, "order_id", "left_semi"))
    updates = W.order_fact_from(headers, buyers, financials)
    return store.append_versions(
        "fact_orders",
        updates,
        ("order_id",),
        validate=lambda df: require_key(df, "fact_orders", ("order_id",)),
    )


# --- report pack ----------------------------------------------------------------------


def business_report_pack(layers: Layers, out_dir: str) -> DataFrame:
    """Publish the view, run the fourteen analyses and export each as CSV.

    ``out_dir`` must not exist yet; each report goes to ``out_dir/<name>``.
    The view is cached for the fourteen reads and released afterwards.
    Returns one row per report: name, rows and folder.
    """
    spark = layers.raw.spark
    view = layers.order_metrics.cache()
    view.createOrReplaceTempView("order_metrics")
    raw = layers.raw
    results = {
        "top_categories": A.top_categories(view),
        "delivery_by_state": A.delivery_by_state(view),
        "monthly_sales": A.monthly_sales(view),
        "speed_vs_review": A.speed_vs_review(view),
        "customer_retention": A.customer_retention(raw["customers"], raw["order_headers"]),
        "payment_mix": A.payment_mix(raw["order_payments"], raw["order_headers"]),
        "freight_ratio": A.freight_ratio(view),
        "seller_concentration": A.seller_concentration(layers.fact_order_items),
        "status_counts": A.status_counts(layers.fact_orders),
        "late_delivery_rate": A.late_delivery_rate(view),
        "logistics_breakdown": A.logistics_breakdown(view),
        "product_affinity": A.product_affinity(layers.fact_order_items, layers.dim_products),
        "seller_matrix": A.seller_matrix(layers.dim_sellers, layers.fact_order_items, layers.review_scores),
        "purchase_heatmap": A.purchase_heatmap(view),
    }
    summary = []
    try:
        for name, df in results.items():
            money, percent = REPORT_FORMATS[name]
            path = export_csv(format_columns(df, money, percent), os.path.join(out_dir, name))
            rows = spark.read.option("header", True).csv(path).count()
            summary.append((name, rows, path))
    finally:
        view.unpersist()
    return spark.createDataFrame(summary, "report string, rows long, path string")


def new_run_folder(root: str, prefix: str) -> str:
    """A folder name under ``root`` that no earlier run used."""
    return os.path.join(root, f"{prefix}-{time.time_ns()}-{uuid.uuid4().hex[:8]}")


__all__ = [
    "DataCheckError",
    "build_order_facts",
    "build_warehouse",
    "business_report_pack",
    "load_raw_tables",
    "merge_order_batch",
    "rebuild",
    "stored_raw",
]
