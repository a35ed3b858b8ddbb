"""Open orders by day and stage, to see backlogs build up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAGES = ("awaiting_approval", "awaiting_carrier", "in_transit")


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Orders waiting for approval, for the carrier or in transit at the end of every day.

    An order adds one to a stage on the day it enters it and takes one away on
    the day it leaves it; running sums over the calendar give the open orders.
    So an order costs a few small rows however long it stays open, and only one
    row per day is summed in order.  An order counts under the last stage it has
    reached, whatever steps were skipped or dated out of order.

    Left out are orders without a purchase time, canceled and unavailable
    ones, and delivered ones whose delivery time is missing.
    """
    status = F.coalesce("order_status", F.lit(""))
    lost = status.isin("canceled", "unavailable") | ((status == "delivered") & F.col("order_delivered_customer_date").isNull())
    never = F.lit("9999-12-31").cast("date")
    day = lambda column: F.coalesce(F.to_date(column), never)
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~lost).select(
        day("order_purchase_timestamp").alias("purchased"),
        day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("shipped"),
        day("order_delivered_customer_date").alias("delivered"),
    )
    spans = {
        "awaiting_approval": ("purchased", F.least("approved", "shipped", "delivered")),
        "awaiting_carrier": (F.greatest("purchased", "approved"), F.least("shipped", "delivered")),
        "in_transit": (F.greatest("purchased", "shipped"), F.col("delivered")),
    }

    def steps(stage: str) -> Column:
        start, end = spans[stage]
        start = F.col(start) if isinstance(start, str) else start
        step = lambda date, n: F.struct(date.alias("backlog_date"), F.lit(stage).alias("stage"), F.lit(n).alias("step"))
        return F.when(start < end, F.array(step(start, 1), step(end, -1))).otherwise(F.array().cast("array<struct<backlog_date:date,stage:string,step:int>>"))

    changes = dated.select(F.explode(F.concat(*[steps(s) for s in STAGES])).alias("change")).select("change.*")
    per_day = changes.groupBy("backlog_date").agg(*[F.sum(F.when(F.col("stage") == s, F.col("step"))).alias(s) for s in STAGES])
    span = dated.agg(F.min("purchased").alias("first"), F.max("purchased").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("backlog_date"))
    so_far = Window.orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, 0)
    open_orders = calendar.join(per_day, "backlog_date", "left").select("backlog_date", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in STAGES])
    return open_orders.withColumn("open_orders", F.col(STAGES[0]) + F.col(STAGES[1]) + F.col(STAGES[2]))


DAILY_ORDER_BACKLOG_SQL = """
WITH o AS (SELECT * FROM order_headers WHERE order_purchase_timestamp IS NOT NULL
           AND COALESCE(order_status, '') NOT IN ('canceled', 'unavailable')
           AND NOT (COALESCE(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series(MIN(order_purchase_timestamp)::DATE, MAX(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS d FROM o),
open AS (SELECT d, COALESCE(order_delivered_carrier_date < d + 1, FALSE) AS shipped, COALESCE(order_approved_at < d + 1, FALSE) AS approved
         FROM days JOIN o ON order_purchase_timestamp < d + 1 AND NOT COALESCE(order_delivered_customer_date < d + 1, FALSE))
SELECT d AS backlog_date, COUNT(*) FILTER (NOT shipped AND NOT approved) AS awaiting_approval,
       COUNT(*) FILTER (NOT shipped AND approved) AS awaiting_carrier, COUNT(*) FILTER (shipped) AS in_transit, COUNT(shipped) AS open_orders
FROM days LEFT JOIN open USING (d) GROUP BY d
"""
