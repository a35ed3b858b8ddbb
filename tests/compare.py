"""Run reference SQL in DuckDB over the raw tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from mercato.sources.schemas import RAW_TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, Decimal):
        return ("num", Decimal(v).normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("time", v.isoformat())
    return ("str", str(v))


def _loose(a, b) -> bool:
    """Equal values, allowing float round-off between engines."""
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] in ("float", "num") and b[0] in ("float", "num"):
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return False


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v[1]) if v[0] != "float" else repr(round(v[1], 6))) for v in row)


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False) -> None:
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(ra, rb)):
            assert _loose(x, y), f"row {i} col {j}: spark {ra} vs sql {rb}"
