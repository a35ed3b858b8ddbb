"""Column helpers: truncated means, hour and day counting, exact ratios, display formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.columns import (
    days_between,
    format_currency,
    format_percent,
    hours_between,
    hours_to_days,
    int_avg,
    is_blank,
    month_key,
    nps_bucket,
    weekday_name,
)
from mercato.functions.exact import decimal_mean_round_half_up, mean_round_half_up, ratio_round_half_up
from tests.builders import ts


def test_int_avg_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 4), (1, 5), (2, -4), (2, -5), (3, None)], "g int, x int")
    got = {r.g: r.m for r in df.groupBy("g").agg(int_avg("x").alias("m")).collect()}
    assert got == {1: 4, 2: -4, 3: None}


def test_mean_round_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 4), (1, 4), (1, 5), (1, 5), (1, 5), (1, 5), (1, 5), (1, 5)], "g int, x int")
    # 38 / 8 = 4.75 exactly; 4.125 style half cases round up
    got = df.groupBy("g").agg(mean_round_half_up("x", 2).alias("m")).first().m
    assert got == Decimal("4.75")
    half = spark.createDataFrame([(4,), (4,), (4,), (4,), (4,), (4,), (5,), (4,)], "x int")  # 33/8 = 4.125
    assert half.agg(mean_round_half_up("x", 2)).first()[0] == Decimal("4.13")


def test_hour_and_day_boundaries(spark):
    df = spark.createDataFrame([(ts("2023-01-01 23:59:00"), ts("2023-01-02 00:01:00"))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(days_between("a", "b").alias("d"), hours_between("a", "b").alias("h")).first()
    assert (row.d, row.h) == (1, 1)
    back = df.select(hours_between("b", "a").alias("h")).first().h
    assert back == -1


def test_hours_to_days_truncates_to_six_places(spark):
    df = spark.createDataFrame([(505,), (-505,), (24,)], "h long")
    got = [r[0] for r in df.select(hours_to_days("h")).collect()]
    assert got == [Decimal("21.041666"), Decimal("-21.041666"), Decimal("1.000000")]


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.50"), 0.0811), (Decimal("0.00"), 1.0227), (Decimal("-1.00"), None), (Decimal("1234567.005"), 12.345)],
        "v decimal(20,3), r double",
    )
    got = [(r[0], r[1]) for r in df.select(format_currency("v"), format_percent("r")).collect()]
    assert got == [
        ("$1,234.50", "8.11%"),
        ("$0.00", "102.27%"),
        ("-$1.00", None),
        ("$1,234,567.01", "1,234.50%"),
    ]


def test_ratio_text_rounding_half_up(spark):
    df = spark.createDataFrame([(1623, 20000), (1, 8), (0, 5), (3, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_round_half_up("n", "d", 4)).collect()]
    assert got == [812, 1250, 0, None]  # 8.115% rounds up to 8.12%


def test_nps_weekday_month_blank(spark):
    df = spark.createDataFrame(
        [(2, ts("2024-01-01 10:00:00"), "  \t"), (3, ts("2023-12-31 23:00:00"), "ok"), (4, None, None), (None, None, "")],
        "s int, t timestamp_ntz, m string",
    )
    got = df.select(nps_bucket("s"), weekday_name("t"), month_key("t"), is_blank("m")).collect()
    assert [tuple(r) for r in got] == [
        ("Detractor", "Monday", "2024-01", True),
        ("Passive", "Sunday", "2023-12", False),
        ("Promoter", None, None, True),
        ("Passive", None, None, True),
    ]


def test_decimal_mean_exact_and_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", Decimal("1.000000000000001")), ("a", Decimal("1.000000000000000")), ("b", Decimal("-0.000000000000001")),
         ("b", Decimal("0.000000000000000")), ("c", None)],
        "k string, v decimal(18,15)",
    )
    got = {r.k: r.m for r in df.groupBy("k").agg(decimal_mean_round_half_up("v", 15).alias("m")).collect()}
    assert got["a"] == Decimal("1.000000000000001")
    assert got["b"] == Decimal("-0.000000000000001")
    assert got["c"] is None


def test_month_key_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([(ts("2018-11-04 00:30:00"),)], "t timestamp_ntz")
        assert df.select(month_key("t"), F.hour("t")).first() == ("2018-11", 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
