"""Physical plans: no Cartesian products, no Python in the hot path, filters pushed down."""

from __future__ import annotations

import contextlib
import io

import pytest

from mercato import jobs
from tests.conftest import data_dir

ANALYSES = [
    jobs.top_categories,
    jobs.top_categories_per_order,
    jobs.delivery_by_state,
    jobs.monthly_sales,
    jobs.speed_vs_review,
    jobs.customer_retention,
    jobs.payment_mix,
    jobs.freight_ratio,
    jobs.status_counts,
    jobs.late_delivery_rate,
    jobs.logistics_breakdown,
    jobs.product_affinity,
    jobs.seller_matrix,
    jobs.purchase_heatmap,
    jobs.state_flow_matrix,
    jobs.seller_customer_distance,
    jobs.category_monthly_trend,
    jobs.monthly_sales_growth,
    jobs.payment_installments_profile,
    jobs.order_status_by_month,
    jobs.seller_scorecard,
    jobs.customer_360,
    jobs.cohort_retention,
    jobs.key_violations,
    jobs.column_width_violations,
    jobs.orphan_references,
    jobs.approx_distinct_buyers_by_state,
    jobs.approx_lead_time_quantiles,
    jobs.approx_heavy_sellers,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", ANALYSES, ids=[j.__name__ for j in ANALYSES])
def test_no_cartesian_or_python(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{job.__name__} plans a {node}"


def test_delivered_filter_reaches_the_scan(spark):
    text = plan_text(jobs.monthly_sales(spark, data_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:") and "order_status" in line]
    assert pushed and "EqualTo(order_status,delivered)" in pushed[0]
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01T00:00)" in pushed[0]


def test_unused_category_lookup_is_dropped(spark):
    text = plan_text(jobs.monthly_sales(spark, data_dir("sf0.001")))
    assert "products.parquet" not in text and "category_translation.parquet" not in text
    assert "review_comment_message" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.status_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_status:string>" in text
