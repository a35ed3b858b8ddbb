"""Data-quality reports over the raw tables.

Key, width and reference checks cover the rules the source schema declares
but Parquet cannot enforce; the timeline and coordinate reports find rows to
quarantine before they distort delivery or location analyses.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import haversine_km
from mercato.operators.checks import key_violations, misfit_report, orphan_counts, type_misfits, width_violations
from mercato.plans.warehouse import zip_centroids
from mercato.sources.raw import RawTables
from mercato.sources.schemas import CHECKED_KEYS, COLUMN_WIDTHS, RAW_SCHEMAS, REFERENCES


def all_key_violations(raw: RawTables) -> DataFrame:
    """NULL or repeated declared keys across the raw tables."""
    parts = [key_violations(raw[t], t, keys) for t, keys in CHECKED_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def all_width_violations(raw: RawTables) -> DataFrame:
    """Values longer than their declared width, per table and column."""
    parts = [width_violations(raw[t], t, widths) for t, widths in COLUMN_WIDTHS.items()]
    return reduce(DataFrame.unionByName, parts)


def column_type_violations(texts: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of the raw tables, given as text: the values that do not fit its declared type.

    Run it on ``load_csv_as_text`` before a load to see everything that is wrong with an
    export; the load itself stops at the first such value.
    """
    misfits = [type_misfits(texts[name], name, schema) for name, schema in RAW_SCHEMAS.items() if name in texts]
    return misfit_report(reduce(DataFrame.unionByName, misfits))


def all_orphan_references(raw: RawTables) -> DataFrame:
    """Rows per parent reference that find no parent row (nine relations)."""
    parts = [
        orphan_counts(raw[child], ccol, raw[parent], pcol, f"{child}.{ccol}>{parent}.{pcol}")
        for child, ccol, parent, pcol in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


# Timeline anomalies, in report order.
ANOMALIES = (
    "delivered_before_purchase",
    "approved_before_purchase",
    "carrier_before_approval",
    "delivered_without_time",
    "time_without_delivery",
    "purchase_missing",
)


def order_timeline_anomalies(orders: DataFrame) -> DataFrame:
    """One row per order and contradiction between its status and timestamps.

    All six tests run in one pass: each order yields an array of the
    anomalies it shows, which is exploded.
    """
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    status = F.col("order_status")
    is_delivered = status.eqNullSafe(F.lit("delivered"))
    null_ts = F.lit(None).cast("timestamp_ntz")
    tests = [
        (F.coalesce(delivered < purchase, F.lit(False)), delivered),
        (F.coalesce(approved < purchase, F.lit(False)), approved),
        (F.coalesce(carrier < approved, F.lit(False)), carrier),
        (is_delivered & delivered.isNull(), null_ts),
        (~is_delivered & delivered.isNotNull(), delivered),
        (purchase.isNull(), null_ts),
    ]
    found = F.array(
        *[
            F.when(hit, F.struct(F.lit(name).alias("anomaly"), detail.alias("detail_time")))
            for name, (hit, detail) in zip(ANOMALIES, tests)
        ]
    )
    return (
        orders.select("order_id", "order_status", "order_purchase_timestamp", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("__a"))
        .select("order_id", "__a.anomaly", "order_status", "order_purchase_timestamp", "__a.detail_time")
    )


def zip_outlier_points(geo: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Geolocation rows farther than ``max_km`` from their zip centroid.

    Centroids and row counts per zip are one aggregate; the rows then meet
    their zip's single centroid row (a many-to-one join, which adaptive
    execution splits when one zip holds a large share of the rows).
    """
    centers = zip_centroids(geo).join(
        geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(F.count(F.lit(1)).alias("zip_rows")),
        "zip_code",
    )
    points = geo.where(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & F.col("geolocation_lat").isNotNull()
        & F.col("geolocation_lng").isNotNull()
    ).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    measured = points.join(centers, "zip_code").withColumn(
        "distance_km", haversine_km("lat", "lng", "avg_lat", "avg_lng")
    )
    return measured.where(F.col("distance_km") > max_km).select("zip_code", "lat", "lng", "distance_km", "zip_rows")
