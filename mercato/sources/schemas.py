"""Declared schemas of the nine raw marketplace tables.

Types, character widths and keys are the source system's declarations: money
is decimal(10,2), coordinates decimal(18,15), event times zone-less
timestamps, ids and zip prefixes strings (so leading zeros survive).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_COORD = T.DecimalType(18, 15)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw table name -> declared columns, in file order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _COORD),
        ("geolocation_lng", _COORD),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "order_headers": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Declared primary keys of the raw tables (the load job enforces these four).
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "order_headers": ("order_id",),
}

# Keys the key-violation report checks: the four above plus the item key and
# the translation key.
CHECKED_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "category_translation": ("product_category_name",),
}

# Declared character widths of string columns: ids 32, zip prefixes 10,
# cities and category names 100, states 2, status and payment type 50.
COLUMN_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {
        "customer_id": 32,
        "customer_unique_id": 32,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 2,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": 10,
        "geolocation_city": 100,
        "geolocation_state": 2,
    },
    "sellers": {
        "seller_id": 32,
        "seller_zip_code_prefix": 10,
        "seller_city": 100,
        "seller_state": 2,
    },
    "products": {
        "product_id": 32,
        "product_category_name": 100,
    },
    "order_headers": {
        "order_id": 32,
        "customer_id": 32,
        "order_status": 50,
    },
    "order_items": {
        "order_id": 32,
        "product_id": 32,
        "seller_id": 32,
    },
    "order_payments": {
        "order_id": 32,
        "payment_type": 50,
    },
    "order_reviews": {
        "review_id": 32,
        "order_id": 32,
    },
    "category_translation": {
        "product_category_name": 100,
        "product_category_name_english": 100,
    },
}

# Parent references between raw tables, as (child table, child column,
# parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)
