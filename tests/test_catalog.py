"""Published names outlast the session and follow a rebuild."""

from __future__ import annotations

from mercato import jobs
from mercato.plans import refresh
from mercato.plans.layers import WAREHOUSE_TABLES, Layers
from mercato.sources.raw import RawTables
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_names_show_the_warehouse_and_follow_a_rebuild(spark):
    folder = data_dir("sf0.001")
    layers = Layers(RawTables(spark, folder))
    for _ in range(2):
        seen = {r.object_name: r for r in jobs.warehouse_catalog(spark, folder).collect()}
    assert set(seen) == {*WAREHOUSE_TABLES, "vw_order_metrics"}
    other = spark.newSession()
    for name in WAREHOUSE_TABLES:
        built = getattr(layers, name)
        assert (seen[name].object_type, seen[name].row_count, seen[name].column_count) == ("table", built.count(), len(built.columns))
        assert other.table(f"dwh.{name}").columns == built.columns
    assert seen["vw_order_metrics"].object_type == "view"
    assert _rows(other.table("dwh.vw_order_metrics")) == _rows(layers.order_metrics)

    raw = layers.raw
    fewer = raw.with_tables(order_headers=raw["order_headers"].where("order_status = 'delivered'"))
    refresh.build_warehouse(fewer, jobs.warehouse_store(spark, folder))
    assert _rows(other.table("dwh.vw_order_metrics")) == _rows(Layers(fewer).order_metrics)
    assert spark.newSession().table("dwh.fact_orders").count() == fewer["order_headers"].count()
