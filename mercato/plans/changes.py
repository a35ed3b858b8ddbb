"""Differences between two full exports of a table, so that later systems take over only what changed."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(value: Column, kind: T.DataType) -> Column:
    text = value.cast("string")
    return F.substring(text, 1, 19) if isinstance(kind, (T.TimestampNTZType, T.TimestampType)) else text


def _sides(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Rows of both exports side by side, as structs ``old`` and ``new``; equal rows are gone."""
    if set(earlier.columns) != set(later.columns):
        raise ValueError(f"the exports have different columns: {sorted(set(earlier.columns) ^ set(later.columns))}")
    old = earlier.select(F.col(key).alias("old_key"), F.struct(*later.columns).alias("old"))
    new = later.select(F.col(key).alias("new_key"), F.struct(*later.columns).alias("new"))
    return old.join(new, F.col("old_key") == F.col("new_key"), "full").where(~F.col("old").eqNullSafe(F.col("new")))


def export_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """One row per difference between two exports whose rows ``key`` tells apart.

    ``change`` is ``added`` or ``removed`` for rows in one export only, and
    ``changed`` for each column that differs, with both values as text.  NULL
    equals NULL and differs from everything else; the order of rows and
    columns never matters.
    """
    nothing = F.lit(None).cast("string")

    def entry(change: str, column: Column = nothing, old: Column = nothing, new: Column = nothing) -> Column:
        return F.struct(F.lit(change).alias("change"), column.alias("column_name"), old.alias("old_value"), new.alias("new_value"))

    fields = [f for f in later.schema.fields if f.name != key]
    differing = [
        F.when(~F.col(f"old.{f.name}").eqNullSafe(F.col(f"new.{f.name}")), entry("changed", F.lit(f.name), *[_as_text(F.col(f"{side}.{f.name}"), f.dataType) for side in ("old", "new")]))
        for f in fields
    ]
    found = F.when(F.col("old").isNull(), F.array(entry("added"))).when(F.col("new").isNull(), F.array(entry("removed"))).otherwise(F.array_compact(F.array(*differing)))
    rows = _sides(earlier, later, key).select(F.coalesce("old_key", "new_key").alias(key), F.explode(found).alias("found"))
    return rows.select(key, "found.*")


def write_changes(earlier: DataFrame, later: DataFrame, key: str, folder: str) -> None:
    """Write what a copy of the earlier export needs to become the later one.

    ``folder/upserts`` takes the added and changed rows in full,
    ``folder/removed`` the keys of removed ones.  Neither may exist yet.
    """
    sides = _sides(earlier, later, key)
    sides.where("new is not null").select("new.*").write.parquet(os.path.join(folder, "upserts"))
    sides.where("new is null").select(F.col("old_key").alias(key)).write.parquet(os.path.join(folder, "removed"))


def apply_changes(copy: DataFrame, folder: str, key: str) -> DataFrame:
    """``copy`` of the earlier export brought up to the later one by what :func:`write_changes` wrote."""
    upserts, removed = (copy.sparkSession.read.parquet(os.path.join(folder, part)) for part in ("upserts", "removed"))
    gone = reduce(DataFrame.union, [upserts.select(key), removed])
    return copy.join(gone, key, "left_anti").unionByName(upserts)
