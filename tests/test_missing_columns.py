"""Raw tables that lack a declared column are rejected, and nothing is stored."""

from __future__ import annotations

import os

import pytest

from mercato.operators.checks import DataCheckError
from mercato.plans import refresh
from mercato.sources.raw import RawTables, read_parquet_table, table_path
from mercato.sources.store import TableStore
from tests.conftest import data_dir


def test_a_table_without_a_declared_column_is_rejected(spark, scratch):
    source, folder = RawTables(spark, data_dir("sf0.001")), os.path.join(scratch, "without-price")
    for name in source.names():
        table = source[name]
        (table.drop("price") if name == "order_items" else table).write.parquet(table_path(folder, name))
    with pytest.raises(DataCheckError, match="order_items: missing columns price"):
        read_parquet_table(spark, folder, "order_items")
    store = TableStore(spark, os.path.join(scratch, "store-without-price"))
    with pytest.raises(DataCheckError):
        refresh.load_raw_tables(RawTables(spark, folder), store)
    assert not any(store.exists(name) for name in source.names())
