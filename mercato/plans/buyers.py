"""Offers for one-time buyers, parcels still on their way, and what buyers complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.reference_sql import DIM_REVIEWS_SQL

def win_back_offers(customers: DataFrame, orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Every one-time buyer with the category that buyers like them chose next.

    Persons with several orders show the way: each two neighbouring orders are
    a step from one category to the next, and the most frequent step from the
    buyer's category wins, ties to the smaller category.  Where no step starts
    there, all steps count.  ``categories`` has one category per order.  A
    person's orders are sorted in one task; they are few.
    """
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    headers = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"))
    rows = headers.join(persons, "customer_id").join(categories, "order_id", "left")
    person = Window.partitionBy("customer_unique_id")
    in_order = person.orderBy(F.asc_nulls_first("bought"), "order_id")
    placed = rows.select("customer_unique_id", "order_id", "category_name", F.lead("category_name").over(in_order).alias("following"), F.count(F.lit(1)).over(person).alias("orders"))

    steps = placed.where("category_name is not null and following is not null").groupBy("category_name", "following").agg(F.count(F.lit(1)).alias("steps"))
    most = F.min_by(F.struct("following", "steps"), F.struct(-F.col("steps"), F.col("following")))
    offers = steps.groupBy("category_name").agg(most.alias("offer"))
    anywhere = steps.groupBy("following").agg(F.sum("steps").alias("steps")).agg(most.alias("offer")).scalar()
    once = placed.where("orders = 1").join(offers, "category_name", "left").withColumn("offer", F.coalesce("offer", anywhere))
    return once.select(
        "customer_unique_id", "order_id", F.col("category_name").alias("bought_category"), F.col("offer.following").alias("offer_category"), F.coalesce("offer.steps", F.lit(0)).alias("offer_steps")
    )


def parcel_arrival_curve(orders_fact: DataFrame) -> DataFrame:
    """Share of parcels still on the way after each number of days, per buyer state (Kaplan-Meier).

    Parcels that have not arrived count as open until the last day the data
    know of, so states with many lost parcels don't look fast.  Parcels are
    counted per state and day first; only these counts are summed in order.
    """
    shipped, arrived = F.to_date("order_delivered_carrier_date"), F.to_date("order_delivered_customer_date")
    last_day = orders_fact.agg(F.greatest(F.max(shipped), F.max(arrived))).scalar()
    status = F.coalesce("order_status", F.lit(""))
    unclear = status.isin("canceled", "unavailable") | ((status == "delivered") & arrived.isNull()) | F.coalesce(arrived < shipped, F.lit(False))
    parcels = orders_fact.where(shipped.isNotNull() & ~unclear).select("customer_state", F.datediff(F.coalesce(arrived, last_day), shipped).alias("days"), arrived.isNotNull().cast("long").alias("delivered"))
    counts = parcels.groupBy("customer_state", "days").agg(F.count(F.lit(1)).alias("parcels"), F.sum("delivered").alias("delivered"))
    state = Window.partitionBy("customer_state")
    risk = counts.withColumn("at_risk", F.sum("parcels").over(state.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(state.orderBy("days"))
    return risk.where("delivered > 0").select("customer_state", "days", "at_risk", "delivered", left.alias("open_share"))


def complaint_words(reviews_dim: DataFrame) -> DataFrame:
    """How much more often each word stands in complaints (scores up to 2) than in praise (4 and above).

    A word is a run of letters with their marks, in lower case, and counts once
    per review.  ``log_odds`` compares the odds of the word in both kinds of
    review, with half a review added to each count; above 0 it points to
    complaints.
    """
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)), F.lower))
    score = F.col("review_score")
    scored = reviews_dim.where((score <= 2) | (score >= 4)).select((score <= 2).cast("long").alias("bad"), words.alias("words")).where(F.size("words") > 0)
    counted = [F.sum("bad").alias("detractor_reviews"), F.sum(1 - F.col("bad")).alias("promoter_reviews")]
    totals = scored.agg(F.struct(*counted)).scalar()
    held = scored.select("bad", F.explode("words").alias("word")).groupBy("word").agg(*counted).withColumn("totals", totals)
    odds = lambda kind: F.log((F.col(kind) + 0.5) / (F.col(f"totals.{kind}") - F.col(kind) + 0.5))
    return held.select("word", "detractor_reviews", "promoter_reviews", (odds("detractor_reviews") - odds("promoter_reviews")).alias("log_odds"))


WIN_BACK_OFFERS_SQL = """
WITH c AS (SELECT order_id, arg_min(coalesce(product_category_name_english, product_category_name, 'Unknown'),
                                    (CASE WHEN price IS NULL THEN 1 ELSE 0 END, -coalesce(price, 0), order_item_id)) AS category
           FROM order_items JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name) GROUP BY order_id),
o AS (SELECT customer_unique_id, order_id, category, lead(category) OVER w AS following, COUNT(*) OVER (PARTITION BY customer_unique_id) AS orders
      FROM customers JOIN order_headers USING (customer_id) LEFT JOIN c USING (order_id) WHERE customer_unique_id IS NOT NULL
      WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS FIRST, order_id)),
steps AS (SELECT category, following, COUNT(*) AS n FROM o WHERE category IS NOT NULL AND following IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, following) = 1),
overall AS (SELECT following, SUM(n) AS n FROM steps GROUP BY following ORDER BY n DESC, following LIMIT 1)
SELECT customer_unique_id, order_id, o.category AS bought_category, coalesce(best.following, (SELECT following FROM overall)) AS offer_category,
       CAST(coalesce(best.n, (SELECT n FROM overall), 0) AS BIGINT) AS offer_steps
FROM o LEFT JOIN best ON o.category = best.category WHERE orders = 1
"""

PARCEL_ARRIVAL_CURVE_SQL = """
WITH h AS (SELECT customer_state, order_status AS s, CAST(order_delivered_carrier_date AS DATE) AS a, CAST(order_delivered_customer_date AS DATE) AS b
           FROM order_headers LEFT JOIN customers USING (customer_id)),
p AS (SELECT customer_state, coalesce(b, (SELECT greatest(MAX(a), MAX(b)) FROM h)) - a AS days, b IS NOT NULL AS arrived FROM h
      WHERE a IS NOT NULL AND coalesce(s, '') NOT IN ('canceled', 'unavailable') AND NOT (coalesce(s, '') = 'delivered' AND b IS NULL) AND (b IS NULL OR b >= a)),
d AS (SELECT customer_state, days, COUNT(*) AS delivered FROM p WHERE arrived GROUP BY ALL),
r AS (SELECT d.customer_state, d.days, d.delivered, COUNT(*) AS at_risk FROM d JOIN p ON d.customer_state IS NOT DISTINCT FROM p.customer_state AND p.days >= d.days GROUP BY ALL)
SELECT customer_state, CAST(days AS INT) AS days, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS open_share
FROM r
"""

COMPLAINT_WORDS_SQL = f"""
WITH dim AS ({DIM_REVIEWS_SQL}),
r AS (SELECT review_score <= 2 AS bad, list_distinct(list_transform(regexp_extract_all(concat_ws(' ', review_comment_title, review_comment_message), '\\p{{L}}[\\p{{L}}\\p{{M}}]*'), lambda w: lower(w))) AS words
      FROM dim WHERE review_score <= 2 OR review_score >= 4),
t AS (SELECT COUNT(*) FILTER (bad) AS d_all, COUNT(*) FILTER (NOT bad) AS p_all FROM r WHERE len(words) > 0),
w AS (SELECT word, COUNT(*) FILTER (bad) AS d, COUNT(*) FILTER (NOT bad) AS p FROM (SELECT bad, unnest(words) AS word FROM r) GROUP BY word)
SELECT word, d AS detractor_reviews, p AS promoter_reviews, ln((d + 0.5) / (d_all - d + 0.5)) - ln((p + 0.5) / (p_all - p + 0.5)) AS log_odds FROM w, t
"""
