"""Predictive jobs on the warehouse, trained with Spark ML.

Every model trains on orders (or reviews) from before a cut-off time and
scores those from after it, so evaluation never sees the future.  Features
are built with DataFrame expressions and joins; training (gradient-boosted
trees, logistic regression, k-means) runs distributed in Spark ML.  Each
fitted pipeline is saved to a new folder so a scored table can always be
traced to the model that produced it.

* ``review_detractor_model`` -- will an order's review be a detractor (1-2)?
  Uses the delivery experience (lateness, lead time, status, basket).
* ``late_delivery_model`` -- will a delivered order arrive after its
  estimate?  Uses only what is known at purchase time.
* ``delivery_days_regression`` -- how many days will delivery take?  Same
  purchase-time features, absolute-error boosting.
* ``review_text_score_model`` -- low, mid or high score band from the review
  title and message alone (word and word-pair TF-IDF, multinomial regression).
* ``monthly_revenue_forecast`` -- revenue of the coming months, from a trend
  and a season fitted to the past ones.
* ``buyer_zone_clustering`` -- delivery zones from buyer zip centroids,
  weighted by orders (k-means).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import days_between, haversine_km, is_blank, month_index, month_key

CUTOFF = "2023-07-01 00:00:00"


def _before(col: str, cutoff: str):
    return F.col(col) < F.lit(cutoff).cast("timestamp_ntz")


def _save(model: PipelineModel, path: str | None) -> PipelineModel:
    if path:
        model.write().save(path)
    return model


def _probability_of_one(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, vector_to_array("probability")[1])


# --- order features ---------------------------------------------------------------


def basket_features(items: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: item rows, distinct sellers and products, weight, price, freight, main seller state."""
    rows = items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").join(
        products.select("product_id", "product_weight_g"), "product_id", "left"
    )
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_rows"),
        F.countDistinct("seller_id").alias("basket_sellers"),
        F.countDistinct("product_id").alias("basket_products"),
        F.coalesce(F.sum("product_weight_g"), F.lit(0)).cast("double").alias("basket_weight"),
        F.sum("price").cast("double").alias("basket_price"),
        F.sum("freight_value").cast("double").alias("basket_freight"),
        F.min_by("seller_state", F.struct(F.coalesce(-F.col("price"), F.lit(0)), "order_item_id")).alias(
            "main_seller_state"
        ),
    )


PURCHASE_NUMERIC = (
    "est_days",
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
    "buyer_zip",
    "basket_rows",
    "basket_sellers",
    "basket_products",
    "basket_weight",
    "basket_price",
    "basket_freight",
)


def purchase_features(orders_fact: DataFrame, basket: DataFrame) -> DataFrame:
    """What is known when an order is placed: timing, estimate window, buyer place, basket."""
    purchase = F.col("order_purchase_timestamp")
    return orders_fact.join(basket, "order_id", "left").select(
        "*",
        F.coalesce(days_between(purchase, "order_estimated_delivery_date"), F.lit(-1)).cast("double").alias("est_days"),
        F.month(purchase).cast("double").alias("purchase_month"),
        F.dayofweek(purchase).cast("double").alias("purchase_weekday"),
        F.hour(purchase).cast("double").alias("purchase_hour"),
        F.coalesce(F.expr("try_cast(customer_zip AS int)"), F.lit(-1)).cast("double").alias("buyer_zip"),
    ).fillna(0.0, subset=[c for c in PURCHASE_NUMERIC if c.startswith("basket_")])


def _category_stages(columns: dict[str, str], target: str) -> list:
    """Each category as the smoothed mean label of its training rows, so that trees take any number of categories.

    ``columns`` maps text columns to feature names; unseen values get the overall mean.
    The encoder marks its output as category numbers, which trees would cut to
    whole ones; adding zero leaves plain numbers.
    """
    numbers, means = [f"{name}_ix" for name in columns.values()], [f"{name}_mean" for name in columns.values()]
    index = StringIndexer(inputCols=list(columns), outputCols=numbers, handleInvalid="keep")
    encode = TargetEncoder(
        inputCols=numbers, outputCols=means, labelCol="label", targetType=target, smoothing=20.0, handleInvalid="keep"
    )
    plain = ", ".join(f"{mean} + 0D AS {name}" for mean, name in zip(means, columns.values(), strict=True))
    return [index, encode, SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__")]


def _purchase_stages(target: str) -> list:
    states = {"customer_state": "buyer_state", "main_seller_state": "seller_state"}
    assemble = VectorAssembler(inputCols=[*PURCHASE_NUMERIC, *states.values()], outputCol="features", handleInvalid="keep")
    return [*_category_stages(states, target), assemble]


# --- detractor reviews --------------------------------------------------------------

DELIVERY_NUMERIC = (
    "is_late_delivery",
    "is_delivered",
    "is_canceled",
    "lead_days",
    "gap_days",
    "has_delivery",
    "items_count_d",
    "total_value_d",
    "total_freight_d",
)


def delivery_features(orders_fact: DataFrame) -> DataFrame:
    """How the order went: lateness, lead time, gap to the estimate, status, basket size."""
    return orders_fact.select(
        "*",
        F.coalesce("actual_lead_time_days", F.lit(-1)).cast("double").alias("lead_days"),
        F.coalesce("delivery_gap_days", F.lit(0)).cast("double").alias("gap_days"),
        F.col("order_delivered_customer_date").isNotNull().cast("double").alias("has_delivery"),
        F.col("items_count").cast("double").alias("items_count_d"),
        F.col("total_order_value").cast("double").alias("total_value_d"),
        F.col("total_freight").cast("double").alias("total_freight_d"),
    )


def review_detractor_model(
    orders_fact: DataFrame, scores: DataFrame, model_path: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """P(detractor review) for labelled orders purchased on or after ``cutoff``.

    ``scores`` holds one review score per order (the latest review).  The
    model trains on labelled orders purchased before the cut-off.
    """
    labelled = (
        delivery_features(orders_fact)
        .join(scores.where(F.col("review_score").isNotNull()), "order_id")
        .withColumn("label", (F.col("review_score") <= 2).cast("double"))
    )
    stages = [
        *_category_stages({"order_status": "status"}, "binary"),
        VectorAssembler(inputCols=[*DELIVERY_NUMERIC, "status"], outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
    ]
    train = labelled.where(_before("order_purchase_timestamp", cutoff))
    model = _save(Pipeline(stages=stages).fit(train), model_path)
    later = labelled.where(~_before("order_purchase_timestamp", cutoff))
    return _probability_of_one(model.transform(later), "p_detractor").select("order_id", "p_detractor")


# --- late delivery and delivery days --------------------------------------------------


def late_delivery_model(
    orders_fact: DataFrame, basket: DataFrame, model_path: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """P(late) for delivered orders purchased on or after ``cutoff``, from purchase-time facts."""
    labelled = purchase_features(
        orders_fact.where((F.col("is_delivered") == 1) & F.col("order_delivered_customer_date").isNotNull()), basket
    ).withColumn("label", F.col("is_late_delivery").cast("double"))
    stages = [*_purchase_stages("binary"), GBTClassifier(labelCol="label", maxIter=60, maxDepth=4, seed=7)]
    model = _save(Pipeline(stages=stages).fit(labelled.where(_before("order_purchase_timestamp", cutoff))), model_path)
    later = labelled.where(~_before("order_purchase_timestamp", cutoff))
    return _probability_of_one(model.transform(later), "p_late").select("order_id", "p_late")


def delivery_days_regression(
    orders_fact: DataFrame, basket: DataFrame, model_path: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Predicted delivery days for delivered orders purchased on or after ``cutoff``."""
    labelled = purchase_features(
        orders_fact.where((F.col("is_delivered") == 1) & F.col("actual_lead_time_days").isNotNull()), basket
    ).withColumn("label", F.col("actual_lead_time_days").cast("double"))
    stages = [
        *_purchase_stages("continuous"),
        GBTRegressor(labelCol="label", lossType="absolute", maxIter=60, maxDepth=5, seed=7),
    ]
    model = _save(Pipeline(stages=stages).fit(labelled.where(_before("order_purchase_timestamp", cutoff))), model_path)
    later = labelled.where(~_before("order_purchase_timestamp", cutoff))
    return model.transform(later).select("order_id", F.col("prediction").alias("predicted_days"))


# --- review text ----------------------------------------------------------------------------

SCORE_BANDS = ("low", "mid", "high")


def score_band(score) -> F.Column:
    """'low' for scores 1-2, 'mid' for 3, 'high' for 4-5."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s <= 2, "low").when(s == 3, "mid").otherwise("high")


def review_text_score_model(
    reviews_dim: DataFrame, model_path: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Score band of reviews created on or after ``cutoff`` from their title and message.

    Text is lower-cased and split on anything that is not a letter or digit
    (accents kept); words and word pairs are hashed into TF-IDF features for
    a multinomial logistic regression.
    """
    labelled = reviews_dim.where(F.col("review_score").isNotNull() & ~is_blank("review_comment_message")).select(
        "review_id",
        "review_creation_date",
        F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), "review_comment_message").alias("text"),
        score_band("review_score").alias("band"),
    )
    stages = [
        StringIndexer(inputCol="band", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.001, family="multinomial"),
    ]
    train = labelled.where(_before("review_creation_date", cutoff))
    model = _save(Pipeline(stages=stages).fit(train), model_path)
    labels = model.stages[0].labels
    later = labelled.where(~_before("review_creation_date", cutoff))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_band", labels=labels).transform(
        model.transform(later)
    )
    return scored.select("review_id", F.col("predicted_band").alias("band"))


# --- revenue forecast ------------------------------------------------------------------------

#: How many months' evidence it takes to move a month of the year half way from the trend.
SEASON_PRIOR = 4.0


def monthly_revenue_forecast(orders_fact: DataFrame, months: int = 6, model_path: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Revenue of delivered orders in each of the ``months`` months from ``cutoff`` (a month's first moment).

    A linear regression on the month's number and on the month of the year,
    learnt from the revenue of all earlier months; months without sales count as zero.
    With two or three years of history each month of the year was seen a few
    times only, so its deviation from the trend is shrunk.  Without any history
    the forecast is zero.
    """
    spark = orders_fact.sparkSession
    delivered = orders_fact.where((F.col("is_delivered") == 1) & _before("order_purchase_timestamp", cutoff))
    sums = delivered.groupBy(month_index("order_purchase_timestamp").alias("month_no")).agg(F.sum("total_order_value").cast("double").alias("revenue"))
    start = spark.range(1).select(month_index(F.lit(cutoff).cast("timestamp_ntz"))).first()[0]
    past = {r.month_no: r.revenue or 0.0 for r in sums.collect()}  # one row per month of history
    ahead = spark.range(months).select((F.lit(start) + F.col("id")).cast("int").alias("month_no"), F.add_months(F.lit(cutoff[:10]).cast("date"), F.col("id").cast("int")).alias("first_day"))
    if not past:
        return ahead.select(month_key("first_day").alias("month"), F.lit(0.0).alias("predicted_revenue"))
    history = spark.createDataFrame([(m, past.get(m, 0.0)) for m in range(min(past), start)], "month_no int, revenue double")
    scale = history.agg(F.stddev_pop("revenue")).first()[0] or 1.0
    seasons = ", ".join(f"double(month_no % 12 = {m}) AS season_{m}" for m in range(12))
    stages = [
        SQLTransformer(statement=f"SELECT *, double(month_no - {start}) AS trend, {seasons} FROM __THIS__"),
        VectorAssembler(inputCols=["trend", *[f"season_{m}" for m in range(12)]], outputCol="features"),
        LinearRegression(labelCol="label", regParam=SEASON_PRIOR / history.count(), standardization=False, solver="normal"),
        SQLTransformer(statement=f"SELECT *, greatest(prediction * {scale!r}D, 0D) AS predicted_revenue FROM __THIS__"),
    ]
    model = _save(Pipeline(stages=stages).fit(history.withColumn("label", F.col("revenue") / scale)), model_path)
    return model.transform(ahead).select(month_key("first_day").alias("month"), "predicted_revenue")


# --- buyer zones ----------------------------------------------------------------------------------


def buyer_zone_clustering(
    orders_fact: DataFrame, zips_dim: DataFrame, zones: int = 12, model_path: str | None = None
) -> DataFrame:
    """Delivery zones: k-means over buyer zip centroids weighted by their orders.

    Longitude is scaled by the cosine of the latitude so that distances in
    the feature space follow distances on the ground.  Returns one row per
    buyer zip: its zone, orders, centroid, the zone centre and the distance
    to it in km.
    """
    per_zip = orders_fact.groupBy(F.col("customer_zip").alias("zip_code")).agg(F.count(F.lit(1)).alias("orders"))
    located = per_zip.join(zips_dim.select("zip_code", "avg_lat", "avg_lng"), "zip_code").select(
        "zip_code",
        F.col("orders").cast("double").alias("orders"),
        F.col("avg_lat").cast("double").alias("lat"),
        F.col("avg_lng").cast("double").alias("lng"),
    )
    featured = located.withColumn("x", F.col("lng") * F.cos(F.radians("lat"))).withColumn("y", F.col("lat"))
    stages = [
        VectorAssembler(inputCols=["x", "y"], outputCol="features"),
        KMeans(k=zones, seed=7, weightCol="orders", maxIter=50, featuresCol="features", predictionCol="zone"),
    ]
    model = _save(Pipeline(stages=stages).fit(featured), model_path)
    assigned = model.transform(featured)
    centres = assigned.groupBy("zone").agg(
        (F.sum(F.col("lat") * F.col("orders")) / F.sum("orders")).alias("zone_lat"),
        (F.sum(F.col("lng") * F.col("orders")) / F.sum("orders")).alias("zone_lng"),
    )
    return assigned.join(centres, "zone").select(
        "zip_code",
        F.col("zone").cast("int").alias("zone"),
        F.col("orders").cast("long").alias("orders"),
        "lat",
        "lng",
        "zone_lat",
        "zone_lng",
        haversine_km("lat", "lng", "zone_lat", "zone_lng").alias("km_to_zone_centre"),
    )
