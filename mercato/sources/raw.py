"""Readers for the raw marketplace tables.

Tables come either as Parquet (one file or folder per table, named after the
table) or as the source system's CSV exports.  Both readers bind the declared
schema instead of inferring one, so a type drift fails loudly and Parquet
scans prune to the columns a plan uses.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.checks import DataCheckError, fits_type
from mercato.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``data_dir`` (Parquet layout)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _require_columns(name: str, present: list[str]) -> None:
    known = {c.lower() for c in present}
    missing = [c for c in RAW_SCHEMAS[name].names if c.lower() not in known]
    if missing:
        raise DataCheckError(f"{name}: missing columns {', '.join(missing)}")


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    A table that lacks a declared column is rejected: Spark would read the
    column as all NULL.  The files' schema is read once; only where it differs
    from the declared one is the table opened again under that.
    """
    path, declared = table_path(data_dir, name), RAW_SCHEMAS[name]
    table = spark.read.parquet(path)
    _require_columns(name, table.columns)
    types = {f.name: f.dataType for f in table.schema.fields}
    if all(types.get(f.name) == f.dataType for f in declared.fields):
        return table.select(*declared.names)
    return spark.read.schema(declared).parquet(path)


#: Stands for nothing in CSV files, so that empty text in quotes is not taken for a missing value.
_NEVER = "\x01\x01"


def load_csv_as_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An export (a file or a folder of files) with every declared column as text, exactly as written.

    Nothing between two commas is NULL, quotes around nothing are empty text;
    blanks and leading zeros stay.  Every file starts with a header: declared
    columns are found by name, others are ignored, and a missing one is an
    error.  Files of one folder must have the same header.

    Review text holds line breaks, so review files are read in multi-line
    mode, one task per file; the others are split freely.  Line breaks in text
    stay as they are, except that CR LF becomes LF in a file whose own lines
    end in CR LF.
    """
    text = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NEVER)
        .option("multiLine", name == "order_reviews")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    _require_columns(name, text.columns)
    return text.select(*RAW_SCHEMAS[name].names)


def load_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An export in its declared types; a value that does not fit its type fails the read and is named in the error."""

    def typed(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return value
        refused = F.raise_error(F.concat(F.lit(f"{name}.{field.name} is no {field.dataType.simpleString()}: "), value))
        return F.when(fits_type(value, field.dataType), value.try_cast(field.dataType)).otherwise(refused.cast(field.dataType)).alias(field.name)

    return load_csv_as_text(spark, path, name).select(*[typed(f) for f in RAW_SCHEMAS[name].fields])


def csv_exports(spark: SparkSession, folder: str) -> RawTables:
    """The nine tables of ``folder``, each from ``<name>.csv`` (a file or a folder of files)."""
    return RawTables(spark, None, {name: load_csv(spark, os.path.join(folder, f"{name}.csv"), name) for name in RAW_TABLES})


class RawTables:
    """Lazy, memoised access to the nine raw tables of one folder.

    ``raw["order_items"]`` returns the table as a DataFrame; nothing is read
    until a plan that uses it runs.  ``overrides`` replaces single tables, for
    instance with a freshly loaded CSV or an incremental batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"raw table {name!r} was not supplied")
            self._frames[name] = read_parquet_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def names(self) -> Iterable[str]:
        return RAW_TABLES

    def with_tables(self, **frames: DataFrame) -> RawTables:
        merged = dict(self._frames)
        merged.update(frames)
        return RawTables(self.spark, self.data_dir, merged)


def load_customers(spark: SparkSession, path: str) -> DataFrame:
    """Buyer accounts export: five columns keyed on ``customer_id``."""
    return load_csv(spark, path, "customers")


def load_geolocation(spark: SparkSession, path: str) -> DataFrame:
    """Zip-code coordinates export: many rows per zip prefix."""
    return load_csv(spark, path, "geolocation")


def load_sellers(spark: SparkSession, path: str) -> DataFrame:
    """Sellers export keyed on ``seller_id``."""
    return load_csv(spark, path, "sellers")


def load_products(spark: SparkSession, path: str) -> DataFrame:
    """Products export keyed on ``product_id``."""
    return load_csv(spark, path, "products")


def load_order_headers(spark: SparkSession, path: str) -> DataFrame:
    """Orders export: status and five event times, keyed on ``order_id``."""
    return load_csv(spark, path, "order_headers")


def load_order_items(spark: SparkSession, path: str) -> DataFrame:
    """Order items export: one row per unit sold."""
    return load_csv(spark, path, "order_items")


def load_order_payments(spark: SparkSession, path: str) -> DataFrame:
    """Payments export: one row per payment of an order."""
    return load_csv(spark, path, "order_payments")


def load_order_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Reviews export with free text (read in multi-line mode)."""
    return load_csv(spark, path, "order_reviews")


def load_category_translation(spark: SparkSession, path: str) -> DataFrame:
    """Source category name to English name."""
    return load_csv(spark, path, "category_translation")

