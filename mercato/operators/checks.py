"""Data checks as Spark jobs: keys, widths, references and load audits.

Parquet tables enforce neither primary keys nor NOT NULL, so the rules the
source schema declares are checked by aggregations.  Each check returns the
violations as a DataFrame (empty when clean); ``require_*`` turns a non-empty
result into an exception, reading at most one violating row to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataCheckError(ValueError):
    """A table breaks a declared rule (key, width or type)."""


def key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """NULL and repeated values of the key ``keys`` of ``table``.

    One row for all rows with a NULL key column (key_value NULL), and one per
    non-NULL key value held by more than one row (key_value is the key
    columns joined by '|').  Counting is a map-side-combined aggregate, so a
    key repeated on a third of the rows is no harder than a unique one.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    grouped = (
        df.select(F.when(any_null, F.lit(None)).otherwise(value).alias("key_value"), any_null.alias("__null"))
        .groupBy("__null", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("__null") | (F.col("occurrences") > 1))
    )
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.when(F.col("__null"), "null").otherwise("duplicate").alias("violation"),
        "key_value",
        "occurrences",
    )


def require_key(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Raise :class:`DataCheckError` if ``keys`` is NULL or repeated in ``df``."""
    bad = key_violations(df, table, keys).limit(1).collect()
    if bad:
        row = bad[0]
        raise DataCheckError(
            f"{table}: key ({', '.join(keys)}) has a {row['violation']} value "
            f"{row['key_value']!r} on {row['occurrences']} rows"
        )


def width_violations(df: DataFrame, table: str, widths: Mapping[str, int]) -> DataFrame:
    """Per column of ``widths``: rows longer than the declared width, and the longest.

    Width counts Unicode characters; NULLs never violate.  All columns are
    measured in one pass over the table.
    """
    aggs = []
    for name, width in widths.items():
        length = F.char_length(F.col(name))
        aggs.append(F.count_if(length > width).alias(f"bad__{name}"))
        aggs.append(F.max(length).alias(f"max__{name}"))
    stats = df.agg(*aggs)
    rows = [
        stats.select(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(width).alias("declared_width"),
            F.col(f"bad__{name}").alias("bad_rows"),
            F.col(f"max__{name}").cast("int").alias("longest"),
        )
        for name, width in widths.items()
    ]
    return reduce(DataFrame.unionByName, rows).where(F.col("bad_rows") > 0)


def require_widths(df: DataFrame, table: str, widths: Mapping[str, int]) -> None:
    bad = width_violations(df, table, widths).limit(1).collect()
    if bad:
        row = bad[0]
        raise DataCheckError(
            f"{table}.{row['column_name']}: {row['bad_rows']} values longer than "
            f"{row['declared_width']} characters (longest {row['longest']})"
        )


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Child rows whose non-NULL reference finds no parent row (one row).

    Both sides are reduced to their distinct values first (children keep a
    row count per value), so the join moves one row per value; adaptive
    execution broadcasts the parent side only when it turns out small.
    """
    refs = child.select(F.col(child_col).alias("__ref")).where(F.col("__ref").isNotNull())
    parents = (
        parent.select(F.col(parent_col).alias("__ref"))
        .where(F.col("__ref").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    per_value = refs.groupBy("__ref").agg(F.count(F.lit(1)).alias("__rows"))
    matched = per_value.join(parents, "__ref", "left")
    orphan = F.col("__hit").isNull()
    return matched.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows", "orphan_values")


def load_audit(counts: Mapping[str, DataFrame], schema_name: str = "raw") -> DataFrame:
    """Row count and status per table, largest first.

    Each table contributes one ungrouped count, so an empty table still has
    its row, with status 'EMPTY - CHECK IMPORT'.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("Row_Count")).select(
            F.lit(name).alias("Table_Name"), F.lit(schema_name).alias("Schema_Name"), "Row_Count"
        )
        for name, df in counts.items()
    ]
    audit = reduce(DataFrame.unionByName, rows)
    return audit.withColumn("Status", _status("Row_Count")).orderBy(F.col("Row_Count").desc(), F.col("Table_Name").asc())


def fits_type(value: Column, declared: T.DataType) -> Column:
    """Whether text ``value`` is written as ``declared`` demands; NULL always fits.

    Whole numbers have no point and 32 bits (64 for a long), decimals have a point or none and no more
    digits before and after it than declared, and times are existing ones
    written yyyy-MM-dd HH:mm:ss.  Nothing is rounded or trimmed to make it fit.
    """
    if isinstance(declared, T.StringType):
        return F.lit(True)
    if isinstance(declared, T.DecimalType):
        fraction = rf"(\.\d{{1,{declared.scale}}})?" if declared.scale else ""
        pattern = rf"-?0*\d{{1,{declared.precision - declared.scale}}}{fraction}"
    elif isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        pattern = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
    else:
        pattern = r"-?\d+"
    return value.isNull() | (value.rlike(rf"\A(?:{pattern})\z") & value.try_cast(declared).isNotNull())


def type_misfits(text: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """One row per value of a text-typed table that does not fit its declared type, all columns in one pass."""
    checked = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    if not checked:
        return text.sparkSession.createDataFrame([], "table_name string, column_name string, declared_type string, value string")
    found = F.array(
        *[
            F.when(
                ~fits_type(F.col(f.name), f.dataType),
                F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("declared_type"), F.col(f.name).alias("value")),
            )
            for f in checked
        ]
    )
    rows = text.select(F.explode(F.filter(found, lambda x: x.isNotNull())).alias("misfit"))
    return rows.select(F.lit(table).alias("table_name"), "misfit.*")


def misfit_report(misfits: DataFrame) -> DataFrame:
    """Per column of ``type_misfits``: rows, distinct values and the smallest value.

    Equal values are counted first, so a value that spoils a whole column
    costs one row per input partition.
    """
    column = ["table_name", "column_name", "declared_type"]
    values = misfits.groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy(*column).agg(F.sum("n").alias("bad_rows"), F.count(F.lit(1)).alias("bad_values"), F.min("value").alias("example"))


def content_audit(tables: Mapping[str, DataFrame], schema_name: str = "raw") -> DataFrame:
    """Per table: rows, status, NULLs in all columns and characters in all text columns, each in one pass.

    Equal figures before and after a load show that no text was lost or altered on the way.
    """
    total = lambda columns: F.coalesce(F.sum(reduce(lambda a, b: a + b, columns, F.lit(0).cast("long"))), F.lit(0).cast("long"))
    audits = []
    for name, df in tables.items():
        nulls = [F.col(c).isNull().cast("long") for c in df.columns]
        characters = [F.coalesce(F.char_length(f.name), F.lit(0)).cast("long") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        counted = df.agg(F.count(F.lit(1)).alias("Row_Count"), total(nulls).alias("Null_Values"), total(characters).alias("Text_Characters"))
        audits.append(counted.select(F.lit(name).alias("Table_Name"), F.lit(schema_name).alias("Schema_Name"), "Row_Count", _status("Row_Count").alias("Status"), "Null_Values", "Text_Characters"))
    return reduce(DataFrame.unionByName, audits)


def _status(rows: str) -> Column:
    return F.when(F.col(rows) == 0, "EMPTY - CHECK IMPORT").otherwise("OK")
