"""Predictive jobs meet their quality bars on held-out, later rows."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.layers import Layers
from mercato.plans.metrics import latest_review_per_order
from mercato.plans.models import CUTOFF, _category_stages, monthly_revenue_forecast, score_band
from mercato.sources.raw import RawTables
from tests.conftest import data_dir

SCALE = "sf0.1"


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(RawTables(spark, data_dir(SCALE)))


def _auc(scored, labels, score_col):
    joined = scored.join(labels, "order_id")
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label").evaluate(joined)


def _later(df, col):
    return df.where(F.col(col) >= F.lit(CUTOFF).cast("timestamp_ntz"))


def test_detractor_model_auc(spark, layers):
    scored = jobs.review_detractor_model(spark, data_dir(SCALE))
    scores = latest_review_per_order(layers.dim_reviews).where(F.col("review_score").isNotNull())
    later = _later(layers.fact_orders, "order_purchase_timestamp").join(scores, "order_id")
    labels = later.select("order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
    assert scored.count() == labels.count() == scored.select("order_id").distinct().count()
    assert _auc(scored, labels, "p_detractor") >= 0.70


def test_late_model_auc(spark, layers):
    scored = jobs.late_delivery_model(spark, data_dir(SCALE))
    delivered = layers.fact_orders.where(
        (F.col("is_delivered") == 1) & F.col("order_delivered_customer_date").isNotNull()
    )
    labels = _later(delivered, "order_purchase_timestamp").select(
        "order_id", F.col("is_late_delivery").cast("double").alias("label")
    )
    assert scored.count() == labels.count()
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert _auc(scored, labels, "p_late") >= 0.65


def test_delivery_days_beat_median(spark, layers):
    scored = jobs.delivery_days_regression(spark, data_dir(SCALE))
    delivered = layers.fact_orders.where((F.col("is_delivered") == 1) & F.col("actual_lead_time_days").isNotNull())
    train = delivered.where(F.col("order_purchase_timestamp") < F.lit(CUTOFF).cast("timestamp_ntz"))
    median = train.agg(F.median("actual_lead_time_days")).first()[0]
    later = _later(delivered, "order_purchase_timestamp").select("order_id", "actual_lead_time_days")
    joined = scored.join(later, "order_id")
    assert joined.count() == later.count()
    mae = joined.agg(F.avg(F.abs(F.col("predicted_days") - F.col("actual_lead_time_days")))).first()[0]
    base = later.agg(F.avg(F.abs(F.col("actual_lead_time_days") - F.lit(median)))).first()[0]
    assert mae <= 0.85 * base


def test_review_text_accuracy(spark, layers):
    scored = jobs.review_text_score_model(spark, data_dir(SCALE))
    truth = layers.dim_reviews.select("review_id", score_band("review_score").alias("truth"))
    joined = scored.join(truth, "review_id")
    assert joined.count() == scored.count() > 0
    accuracy = joined.agg(F.avg((F.col("band") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy >= 0.85


def test_buyer_zones_cover_located_zips(spark, layers):
    zones = jobs.buyer_zone_clustering(spark, data_dir(SCALE))
    assert zones.select("zip_code").distinct().count() == zones.count() > 0
    assert zones.where(F.col("zone").isNull()).count() == 0


def test_a_decisive_category_decides(spark):
    states = [f"state {i}" for i in range(40)]  # more than a tree's 32 bins
    rows = [(s, float(k % 7), float(i % 2)) for i, s in enumerate(states) for k in range(30)]
    df = spark.createDataFrame(rows, "state string, noise double, label double")
    assemble = VectorAssembler(inputCols=["noise", "place"], outputCol="features")
    for model in (GBTClassifier(maxIter=5, seed=1), GBTRegressor(maxIter=5, seed=1)):
        kind = "binary" if isinstance(model, GBTClassifier) else "continuous"
        fitted = Pipeline(stages=[*_category_stages({"state": "place"}, kind), assemble, model]).fit(df)
        assert fitted.transform(df).where(F.abs(F.col("prediction") - F.col("label")) > 0.2).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, scale):
    forecast = {r.month: r.predicted_revenue for r in jobs.monthly_revenue_forecast(spark, data_dir(scale)).collect()}
    assert sorted(forecast) == [f"2023-{m:02d}" for m in range(7, 13)] and min(forecast.values()) >= 0
    fact = Layers(RawTables(spark, data_dir(scale))).fact_orders_measures.where("is_delivered = 1")
    sums = fact.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m")).agg(F.sum("total_order_value").alias("r"))
    real = {r.m: float(r.r) for r in sums.collect()}
    error = sum(abs(forecast[m] - real[m]) for m in forecast)
    assert error <= 0.85 * sum(abs(real[m.replace("2023", "2022")] - real[m]) for m in forecast)


def test_forecast_without_history_is_zero(spark):
    fact = Layers(RawTables(spark, data_dir("sf0.001"))).fact_orders_measures.limit(0)
    assert {r.predicted_revenue for r in monthly_revenue_forecast(fact).collect()} == {0.0}
