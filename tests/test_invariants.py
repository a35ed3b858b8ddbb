"""Invariants that must hold on any input, checked on the real tables and on random baskets."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercato.plans import analyses as A
from mercato.plans import warehouse as W
from mercato.plans.layers import Layers
from mercato.sources.raw import RawTables
from tests.builders import table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(request, spark):
    return Layers(RawTables(spark, data_dir(request.param)))


def test_one_fact_row_per_order(layers):
    headers = layers.raw["order_headers"]
    fact = layers.fact_orders
    assert fact.count() == headers.count() == fact.select("order_id").distinct().count()


def test_revenue_agrees_across_fact_items_and_deciles(layers):
    items = layers.raw["order_items"]
    known = items.join(layers.raw["order_headers"].select("order_id"), "order_id", "left_semi")
    fact_total = layers.fact_orders.agg(F.sum("total_order_value")).first()[0]
    assert fact_total == known.agg(F.sum("price")).first()[0]
    deciles = A.seller_concentration(items).agg(F.sum("Total_Revenue"), F.sum("Share_of_Total")).first()
    assert deciles[0] == items.agg(F.sum("price")).first()[0]
    assert deciles[1] == pytest.approx(1.0)


def test_counts_sum_to_their_tables(layers):
    orders = layers.raw["order_headers"]
    assert A.status_counts(orders).agg(F.sum("Count")).first()[0] == orders.count()
    view = layers.order_metrics
    assert A.purchase_heatmap(view).agg(F.sum("Orders")).first()[0] == view.count()
    assert layers.order_metrics_one_review.count() == orders.count()


def test_affinity_equals_naive_item_pair_join(layers):
    items = layers.fact_order_items.select("order_id", "product_id")
    products = layers.dim_products.select("product_id", "category_name")
    tagged = items.join(products, "product_id")
    a, b = tagged.alias("a"), tagged.alias("b")
    naive = (
        a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.lower("a.category_name") < F.lower("b.category_name")))
        .groupBy(F.col("a.category_name").alias("Category_A"), F.col("b.category_name").alias("Category_B"))
        .count()
    )
    got = {(r.Category_A, r.Category_B): r.Times_Bought_Together for r in A.category_pair_counts(layers.fact_order_items, layers.dim_products).collect()}
    assert got == {(r.Category_A, r.Category_B): r["count"] for r in naive.collect()}


def test_results_do_not_depend_on_partitioning(spark, layers):
    raw = layers.raw
    shuffled = RawTables(spark, None, {n: raw[n].repartition(3) for n in raw.names()})
    again = Layers(shuffled)
    for build in (
        lambda L: A.top_categories(L.order_metrics),
        lambda L: A.seller_matrix(L.dim_sellers, L.fact_order_items, L.review_scores),
        lambda L: A.seller_concentration(L.fact_order_items),
    ):
        assert build(layers).collect() == build(again).collect()


baskets = st.lists(
    st.lists(st.sampled_from(["Aa", "aa", "Bb", "Cc", "Dd"]), min_size=1, max_size=7), min_size=1, max_size=6
)


@settings(max_examples=15, deadline=None)
@given(baskets)
def test_pair_counts_property(spark, basket_list):
    rows, products = [], {}
    for o, basket in enumerate(basket_list):
        for i, cat in enumerate(basket):
            pid = f"p_{cat}"
            products[pid] = cat
            rows.append({"order_id": f"o{o}", "order_item_id": i + 1, "product_id": pid})
    items = table(spark, "order_items", rows)
    dims = W.dim_products(
        table(spark, "products", [{"product_id": p, "product_category_name": c} for p, c in products.items()]),
        table(spark, "category_translation", []),
    )
    got = {(r.Category_A, r.Category_B): r.Times_Bought_Together for r in A.category_pair_counts(items, dims).collect()}
    expected = Counter()
    for basket in basket_list:
        for x, y in itertools.permutations(range(len(basket)), 2):
            if basket[x].lower() < basket[y].lower():
                expected[(basket[x], basket[y])] += 1
    assert got == dict(expected)
