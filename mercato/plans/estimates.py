"""Approximate aggregates, heavy hitters and stratified sampling.

Sketches keep per-group state bounded however many rows a group has:
HyperLogLog++ for distinct persons, a quantile summary for lead times.  Heavy
sellers come from one exact count per seller.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.warehouse import ORDER_COLUMNS

HASH_BITS = 16
#: Ranges of hashes that a sample counts each stratum in.
HASH_RANGES = 1 << HASH_BITS


def approx_distinct_buyers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per buyer state (HyperLogLog++, relative error ``rsd``).

    At rsd 0.01 an estimate beyond 5% is a five-sigma event; small states
    are counted almost exactly by the sketch's sparse mode.
    """
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("persons_estimate")
    )


def approx_lead_time_quantiles(lead_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of lead days per state.

    ``accuracy`` bounds the rank error of the quantile summary by 1/accuracy
    of the group's rows.
    """
    q = F.percentile_approx("actual_lead_time_days", [0.5, 0.9], accuracy)
    return (
        lead_rows.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
        .select(
            "customer_state",
            "orders",
            F.col("__q")[0].cast("int").alias("p50_days"),
            F.col("__q")[1].cast("int").alias("p90_days"),
        )
    )


def heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all item rows, with exact row counts.

    Rows are counted per seller map-side before the shuffle, so a heavy seller
    costs one row per input partition.  A NULL seller id counts as one seller.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    total = items.agg(F.count(F.lit(1))).scalar()
    counts = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("item_rows_estimate"))
    return counts.where(F.col("item_rows_estimate") >= total * F.lit(min_share))


def stratified_sample(
    df: DataFrame, strata: str, key: str, fraction: float, seed: int = 42
) -> DataFrame:
    """Exactly ceil(count * fraction) rows of every stratum, chosen at random.

    Rows are ordered within their stratum by a seeded hash of ``key`` (then
    the key itself) and the first ones are kept, so the same seed repeats the
    same choice.  Rows are first counted by stratum and range of hashes; the
    counts tell how many rows of each range are kept.  Rows meet their counts,
    and are sorted, by stratum and range: one part in ``HASH_RANGES`` of a
    stratum at a time, however large it is.
    """
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("__range", F.shiftright("__h", 64 - HASH_BITS))
    counts = keyed.groupBy(F.col(strata).alias("__stratum"), F.col("__range").alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    stratum = Window.partitionBy("__stratum")
    before = F.sum("__rows").over(stratum.orderBy("__part")) - F.col("__rows")
    wanted = F.ceil(F.sum("__rows").over(stratum) * F.lit(fraction))
    kept = counts.select("__stratum", "__part", (wanted - before).alias("__open")).where("__open > 0")
    near = keyed.join(kept, F.col(strata).eqNullSafe(F.col("__stratum")) & (F.col("__range") == F.col("__part")))
    in_order = Window.partitionBy("__stratum", "__part").orderBy("__h", F.asc_nulls_first(key))
    return near.withColumn("__r", F.row_number().over(in_order)).where("__r <= __open").select(*df.columns)


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A fixed share of orders from every status, at least one per status."""
    if not 0 < fraction <= 1 or math.isnan(fraction):
        raise ValueError("fraction must lie in (0, 1]")
    return stratified_sample(orders.select(*ORDER_COLUMNS), "order_status", "order_id", fraction, seed)
