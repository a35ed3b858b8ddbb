"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers in the order of their ids.  A Feistel permutation of
these numbers gives each row its place in the shuffled corpus, and the place
alone gives the shard and the slot in it: no table of assignments is kept, and
the same corpus and seed give the same shuffle on any cluster.

The permutation works on a grid of ``high`` x ``low`` numbers, the smallest
near-square one that holds all rows.  Less than one number in ``high`` lies
beyond the last row; a row that lands there is permuted again until it is back
(cycle walking), which keeps all places distinct.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import idiv
from mercato.llm.text import read_table
from mercato.operators.tiles import global_rank

SHARDS = 16
ROUNDS = 4
#: Steps of one walk.  A walk this long has a chance below ``high`` ** -64, and would raise an error.
WALK = 64


def shuffled_place(number: Column, rows: int, seed: int) -> Column:
    """Place (0 to ``rows`` - 1) of row ``number`` in a shuffle of ``rows`` rows; no two rows share one."""
    low = max(isqrt(max(rows - 1, 0)) + 1, 1)
    high = max(-(-rows // low), 1)

    def mixed(half: Column, step: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(half, step, F.lit(seed)), F.lit(size).cast("long"))

    def step(halves: Column, i: Column) -> Column:
        left = (halves["left"] + mixed(halves["right"], i, high)) % F.lit(high).cast("long")
        right = (halves["right"] + mixed(left, i, low)) % F.lit(low).cast("long")
        return F.struct(left.alias("left"), right.alias("right"))

    def permuted(n: Column) -> Column:
        halves = F.struct(idiv(n, F.lit(low)).cast("long").alias("left"), (n % F.lit(low)).cast("long").alias("right"))
        rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
        return F.aggregate(rounds, halves, step, lambda x: x["left"] * F.lit(low).cast("long") + x["right"])

    place = permuted(number)
    beyond = high * low - rows
    if beyond:
        walk = F.sequence(F.lit(1), F.lit(min(beyond, WALK)))
        lost = F.raise_error(F.lit("a walk did not return to the rows; use another seed")).cast("long")
        place = F.aggregate(walk, place, lambda n, _: F.when(n < rows, n).otherwise(permuted(n)), lambda n: F.when(n < rows, n).otherwise(lost))
    return place


def shuffle_into_shards(documents: DataFrame, order: Sequence[str] = ("doc_id", "text"), shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Put every row into one of ``shards`` shards, whose row counts differ by one at most.

    Returns ``document`` (a struct of all columns, whatever their names),
    ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).  ``order``
    names the columns that number the rows, NULL first; the shuffle is
    reproducible if rows equal in them are equal altogether.  NULL and empty
    texts, and each of several repeated rows, get a place like any other row.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    # Repeated rows are interchangeable; the tie column only lets a frequent one spread over tasks.
    rows = documents.select(columns, F.monotonically_increasing_id().alias("tie"))
    ranked = global_rank(rows, [*[F.col(f"document.`{c}`").asc_nulls_first() for c in order], F.col("tie")], "number")
    place = shuffled_place(F.col("number") - 1, ranked.count(), seed)
    placed = ranked.select("document", place.alias("place"))
    return placed.select("document", (F.col("place") % shards).cast("int").alias("shard"), idiv(F.col("place"), F.lit(shards)).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    Only ids, sizes and checksums are sorted and moved, not the texts.
    ``grown_shard`` is NULL: a shuffle by row counts deals all rows anew when
    the number of shards changes.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = shuffle_into_shards(sized, ("doc_id", "text_crc32", "size"))
    return placed.select("document.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
