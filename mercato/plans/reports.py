"""Display formatting and CSV export of analysis results.

Analyses return numbers; reports turn them into the text the business reads:
money as '$1,234.50', rates as '8.11%'.  Percentages are rounded from the
exact integer fraction where one exists, so half-way cases round up exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import format_currency, format_percent
from mercato.functions.exact import ratio_round_half_up, scale_down
from mercato.plans import analyses as A


def percent_text(num, den):
    """'12.34%' from whole numbers num/den, rounded half up; NULL when den is 0."""
    hundredths = ratio_round_half_up(num, den, 4)
    return F.when(hundredths.isNotNull(), F.concat(F.format_number(scale_down(hundredths, 2), 2), F.lit("%")))


def payment_mix_report(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """The payment mix as display text, in the mix's order."""
    g = A.payment_type_orders(payments, orders)
    return g.orderBy(F.col("Total_Volume").desc_nulls_last(), F.col("payment_type").asc_nulls_first()).select(
        "payment_type",
        format_currency("Total_Volume").alias("Total_Volume"),
        percent_text("__orders", "__all").alias("Order_Share"),
    )


def format_columns(df: DataFrame, money: tuple[str, ...] = (), percent: tuple[str, ...] = ()) -> DataFrame:
    """Replace money columns with '$' text and ratio columns with '%' text."""
    out = df
    for c in money:
        out = out.withColumn(c, format_currency(c))
    for c in percent:
        out = out.withColumn(c, format_percent(c))
    return out


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header line to the new folder ``path``.

    Fields holding commas, quotes or line breaks are quoted and inner quotes
    doubled; leading and trailing blanks are kept (Spark's CSV writer trims
    them unless told otherwise).  Reports are small (one row per group), so
    one output file is written; the folder must not exist yet.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# Columns shown as money and as percentages in each published report.
REPORT_FORMATS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "top_categories": (("Total_Revenue",), ()),
    "delivery_by_state": ((), ("Late_Rate",)),
    "monthly_sales": (("Revenue",), ()),
    "speed_vs_review": ((), ()),
    "customer_retention": ((), ("Share_of_Base",)),
    "payment_mix": (("Total_Volume",), ("Order_Share",)),
    "freight_ratio": ((), ()),
    "seller_concentration": (("Total_Revenue",), ("Share_of_Total",)),
    "status_counts": ((), ()),
    "late_delivery_rate": ((), ("Late_Delivery_Rate",)),
    "logistics_breakdown": ((), ()),
    "product_affinity": ((), ()),
    "seller_matrix": ((), ()),
    "purchase_heatmap": ((), ()),
}
