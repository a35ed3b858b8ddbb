"""Global ranks and equal-count tiles without a single-partition window.

``ntile(k).over(Window.orderBy(...))`` moves every row into one task.  Here the
rows are range-partitioned on the ordering, numbered within each partition,
and offset by the row counts of the partitions before them.  Only one small
table with one row per partition is broadcast back to the tasks; the rows
themselves never leave their partitions.  The numbered rows are checkpointed
(materialised in the session's checkpoint folder) so that the counts and the
row numbers come from the same partitioning, and a lost executor recomputes
nothing upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import idiv
from mercato.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, ordering: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row under ``ordering``.

    The ordering must be total (end it with a unique key) for ranks to be
    deterministic.  The result is checkpointed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn("__part", F.shiftright("__mid", _ROW_BITS)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    # One row per partition: the offset of its first row.
    offsets = (
        numbered.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("__part", "__offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn(rank_col, F.col("__offset") + F.col("__local") + 1)
        .drop("__mid", "__part", "__local", "__offset")
    )


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among ``total`` rows, as ``ntile``.

    With q = total div tiles and m = total mod tiles, the first m tiles hold
    q + 1 rows and the rest q.
    """
    q = idiv(total, F.lit(tiles))
    m = total % tiles
    big = m * (q + 1)
    first = idiv(rank - 1, q + 1) + 1
    rest = m + idiv(rank - 1 - big, F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def equal_count_tiles(
    df: DataFrame, ordering: Sequence[Column], tiles: int, tile_col: str = "tile"
) -> DataFrame:
    """Cut ``df`` into ``tiles`` tiles of equal count under ``ordering``.

    Earlier tiles take the remainder, exactly as SQL ``NTILE`` does.
    """
    ranked = global_rank(df, ordering, "__rank")
    total = ranked.agg(F.count(F.lit(1))).scalar()
    return ranked.withColumn(tile_col, tile_of_rank(F.col("__rank"), total, tiles)).drop("__rank")


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], rank_col: str = "group_rank", size_col: str = "group_size"
) -> DataFrame:
    """1-based rank of each row inside its key group, and the group's size.

    A window partitioned by the key would put a whole group into one task;
    a key holding a third of the rows would then run on one core.  Instead
    the rows are ranked globally under (keys, ordering), which spreads every
    group over range partitions, and each group's first global rank (one
    small row per group) is subtracted.
    """
    ranked = global_rank(df, [*(F.col(k).asc_nulls_first() for k in keys), *ordering], "__grank")
    starts = ranked.groupBy(*keys).agg(F.min("__grank").alias("__start"), F.count(F.lit(1)).alias(size_col))
    return (
        ranked.join(starts, [ranked[k].eqNullSafe(starts[k]) for k in keys])
        .select(ranked["*"], starts["__start"], starts[size_col])
        .withColumn(rank_col, F.col("__grank") - F.col("__start") + 1)
        .drop("__grank", "__start")
    )


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, out_col: str = "median") -> DataFrame:
    """Exact median of ``value`` per key (mean of the two middle values for even counts).

    NULL values are left out.  Equal values are counted first, so the running
    counts that find the middle see one row per distinct value of a key; it is
    meant for whole days or hours, of which even a key with most rows has few.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*keys)
    up_to = F.sum("__n").over(group.orderBy("__v"))
    placed = counts.withColumn("__last", up_to).withColumn("__total", F.sum("__n").over(group))
    holds = lambda rank: (rank > F.col("__last") - F.col("__n")) & (rank <= F.col("__last"))
    lower, upper = holds(idiv(F.col("__total") + 1, F.lit(2))), holds(idiv(F.col("__total"), F.lit(2)) + 1)
    middle = placed.where(lower | upper)
    return middle.groupBy(*keys).agg(F.avg(F.col("__v").cast("double")).alias(out_col))
