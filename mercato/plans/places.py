"""Clean city names and the addresses a person has had."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def without_accents(text: F.Column) -> F.Column:
    """``text`` in canonical decomposition without combining marks."""

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        from unicodedata import category, normalize

        return texts.map(lambda t: None if t is None else "".join(c for c in normalize("NFD", t) if category(c)[0] != "M"))

    return plain(text)


def clean_city_names(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One clean name for every city and state as stored, and the rows that hold the pair.

    Spellings that differ in case, accents and white space only are one place
    within a state; it takes its most frequent spelling in lower case, accents
    kept, and equally frequent ones the smaller.  Rows are counted per spelling
    first, so accents are looked at once per spelling and not per row.
    """
    tables = ((customers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))
    rows = reduce(DataFrame.unionByName, [t.select(F.col(f"{p}_city").alias("city"), F.col(f"{p}_state").alias("state")) for t, p in tables])
    pairs = rows.where(F.col("city").isNotNull()).groupBy("city", "state").agg(F.count(F.lit(1)).alias("source_rows"))
    tidy = F.trim(F.regexp_replace(F.lower("city"), r"\p{IsWhite_Space}+", " "))
    spelled = pairs.withColumn("tidy", tidy).withColumn("clean_state", F.upper("state")).withColumn("plain", without_accents(F.col("tidy")))
    used = F.sum("source_rows").over(Window.partitionBy("plain", "clean_state", "tidy"))
    most = Window.partitionBy("plain", "clean_state").orderBy(F.desc("used"), "tidy")
    return spelled.withColumn("used", used).select("city", "state", F.first("tidy").over(most).alias("clean_city"), "clean_state", "source_rows")


def person_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each person's addresses as periods without gap or overlap, in the order of their purchases.

    A period runs from its first purchase until the next one's; purchases that
    follow each other with the same zip code share one, and coming back to an
    earlier address opens another.  City and state are those of the period's
    last order.  A person's orders are sorted in one task; they are few.
    """
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"))
    places = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    rows = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id", *places).join(dated, "customer_id")
    person = Window.partitionBy("customer_unique_id")
    in_order = person.orderBy("bought", "order_id")
    zip_code = F.col(places[0])
    moved = (F.row_number().over(in_order) == 1) | ~zip_code.eqNullSafe(F.lag(zip_code).over(in_order))
    numbered = rows.withColumn("moved", moved.cast("int")).withColumn("period_no", F.sum("moved").over(in_order).cast("int"))
    last = F.max_by(F.struct(*places), F.struct("bought", "order_id"))
    periods = numbered.groupBy("customer_unique_id", "period_no").agg(last.alias("place"), F.min("bought").alias("valid_from"), F.count(F.lit(1)).alias("orders"))
    following = F.lead("valid_from").over(person.orderBy("period_no"))
    return periods.select("customer_unique_id", "period_no", "place.*", "valid_from", following.alias("valid_to"), "orders")


CLEAN_CITY_NAMES_SQL = """
WITH rows AS (SELECT customer_city AS city, customer_state AS state FROM customers
              UNION ALL SELECT seller_city, seller_state FROM sellers
              UNION ALL SELECT geolocation_city, geolocation_state FROM geolocation),
pairs AS (SELECT city, state, upper(state) AS clean_state, trim(regexp_replace(lower(city), '\\s+', ' ', 'g')) AS tidy, COUNT(*) AS source_rows
          FROM rows WHERE city IS NOT NULL GROUP BY city, state),
used AS (SELECT strip_accents(tidy) AS plain, clean_state, tidy, SUM(source_rows) AS n FROM pairs GROUP BY ALL),
best AS (SELECT plain, clean_state, tidy FROM used
         QUALIFY row_number() OVER (PARTITION BY plain, clean_state ORDER BY n DESC, tidy) = 1)
SELECT city, state, best.tidy AS clean_city, pairs.clean_state, source_rows
FROM pairs JOIN best ON strip_accents(pairs.tidy) = plain AND pairs.clean_state IS NOT DISTINCT FROM best.clean_state
"""

PERSON_ADDRESS_HISTORY_SQL = """
WITH o AS (SELECT customer_unique_id AS p, order_id, order_purchase_timestamp AS t, customer_zip_code_prefix AS zip, customer_city, customer_state
           FROM order_headers JOIN customers USING (customer_id)
           WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS all_n, row_number() OVER (PARTITION BY p, zip ORDER BY t, order_id) AS zip_n FROM o WINDOW w AS (PARTITION BY p ORDER BY t, order_id)),
islands AS (SELECT p, zip, MAX(all_n) AS last_n, MIN(t) AS valid_from, COUNT(*) AS orders
            FROM n GROUP BY p, zip, all_n - zip_n)
SELECT i.p AS customer_unique_id, CAST(row_number() OVER w AS INT) AS period_no, i.zip AS customer_zip_code_prefix, n.customer_city, n.customer_state,
       valid_from, lead(valid_from) OVER w AS valid_to, orders
FROM islands i JOIN n ON n.p = i.p AND n.all_n = i.last_n WINDOW w AS (PARTITION BY i.p ORDER BY last_n)
"""
