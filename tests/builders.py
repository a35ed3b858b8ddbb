"""Small raw tables built in tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.sources.raw import RawTables
from mercato.sources.schemas import RAW_SCHEMAS


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[dict]):
    """A raw table from dicts; missing columns are NULL."""
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def raw_tables(spark, **tables: list[dict]) -> RawTables:
    """All nine raw tables, empty unless given."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS}
    return RawTables(spark, None, frames)
