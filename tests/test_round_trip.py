"""CSV exports in, reports out: the whole flow twice, equal to the Parquet path."""

from __future__ import annotations

import os
import tempfile

from mercato.plans import analyses as A
from mercato.plans import refresh
from mercato.plans.layers import Layers
from mercato.sources import raw as R
from mercato.sources.raw import RawTables
from mercato.sources.schemas import RAW_TABLES
from mercato.sources.store import TableStore
from tests.conftest import data_dir

LOADERS = {
    "customers": R.load_customers,
    "geolocation": R.load_geolocation,
    "sellers": R.load_sellers,
    "products": R.load_products,
    "order_headers": R.load_order_headers,
    "order_items": R.load_order_items,
    "order_payments": R.load_order_payments,
    "order_reviews": R.load_order_reviews,
    "category_translation": R.load_category_translation,
}


def _export_csv(spark, folder):
    source = RawTables(spark, data_dir("sf0.001"))
    for name in RAW_TABLES:
        (
            source[name]
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(os.path.join(folder, name))
        )
    return source


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_csv_to_reports_twice(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-flow-", dir=scratch)
    parquet = _export_csv(spark, os.path.join(folder, "in"))
    loaded = RawTables(spark, None, {n: LOADERS[n](spark, os.path.join(folder, "in", n)) for n in RAW_TABLES})

    for name in ("order_headers", "order_items", "order_payments", "customers", "geolocation"):
        assert _rows(loaded[name]) == _rows(parquet[name])

    assert _rows(A.top_categories(Layers(loaded).order_metrics)) == _rows(A.top_categories(Layers(parquet).order_metrics))

    stores = TableStore(spark, os.path.join(folder, "raw")), TableStore(spark, os.path.join(folder, "dwh"))
    outputs = []
    for run in range(2):
        audit = _rows(refresh.load_raw_tables(loaded, stores[0]))
        counts = _rows(refresh.build_warehouse(refresh.stored_raw(stores[0]), stores[1]))
        pack = refresh.business_report_pack(
            Layers.from_store(refresh.stored_raw(stores[0]), stores[1]), os.path.join(folder, f"reports-{run}")
        )
        reports = {
            r.report: _rows(spark.read.option("header", True).option("multiLine", True).csv(r.path))
            for r in pack.collect()
        }
        outputs.append((audit, counts, reports))
    assert outputs[0] == outputs[1]
    assert len(outputs[0][2]) == 14
    assert [r.Status for r in outputs[0][0]] == ["OK"] * 9
