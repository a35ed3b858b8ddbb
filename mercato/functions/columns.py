"""Column helpers shared by the warehouse and the analyses.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Where the marketplace's reporting rules differ from Spark's defaults (means of
integers truncate, hour spans count hour boundaries, decimal ratios truncate,
display formats round half up) the rule lives here, once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Full English weekday names, Sunday first (the numbering of dayofweek()).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

EARTH_RADIUS_KM = 6371.0


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``), a long."""
    return F.call_function("div", _col(a), _col(b))


def int_avg(c: ColumnOrName) -> Column:
    """Mean of an integer column truncated toward zero, as a long.

    Reporting treats the mean of whole numbers as a whole number: (4, 5)
    gives 4 and (-4, -5) gives -4.  NULLs are skipped; all-NULL gives NULL.
    This is an aggregate expression.
    """
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, idiv(F.sum(c), n))


def exact_avg(c: ColumnOrName) -> Column:
    """Plain arithmetic mean (the alternative to :func:`int_avg`)."""
    return F.avg(_col(c))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, an int.

    23:59 to 00:01 the next day is 1.  Zone-less times are used as written.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``, an int.

    (end date - start date) * 24 + hour(end) - hour(start); negative when the
    end comes first and NULL when either time is NULL.
    """
    s, e = _col(start), _col(end)
    return days_between(s, e) * 24 + F.hour(e) - F.hour(s)


def hours_to_days(hours: ColumnOrName) -> Column:
    """Whole hours divided by 24, truncated toward zero to six decimals.

    505 hours gives 21.041666.  The result is decimal(38,6).
    """
    micro_days = idiv(_col(hours).cast("long") * 1000000, F.lit(24))
    return (micro_days.cast(T.DecimalType(38, 0)) / F.lit(1000000)).cast(T.DecimalType(38, 6))


def truncate_decimal(c: ColumnOrName, places: int) -> Column:
    """Truncate a decimal value toward zero to ``places`` decimals, exactly."""
    scale = 10**places
    unscaled = F.call_function("div", _col(c) * F.lit(scale), F.lit(1))
    return (unscaled.cast(T.DecimalType(38, 0)) / F.lit(scale)).cast(T.DecimalType(38, places))


def round_half_up(c: ColumnOrName, places: int) -> Column:
    """Round half away from zero (Spark's ``round``), kept for readability."""
    return F.round(_col(c), places)


def nps_bucket(score: ColumnOrName) -> Column:
    """'Detractor' up to 2, 'Promoter' from 4, anything else (NULL too) 'Passive'."""
    s = _col(score)
    return F.when(s <= 2, "Detractor").when(s >= 4, "Promoter").otherwise("Passive")


def month_key(ts: ColumnOrName) -> Column:
    """'yyyy-MM' of a zone-less time or date, with no time-zone shift."""
    d = F.to_date(_col(ts))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def month_index(ts: ColumnOrName) -> Column:
    """Months since year 0 of a zone-less time or date (year * 12 + month - 1)."""
    d = F.to_date(_col(ts))
    return F.year(d) * 12 + F.month(d) - 1


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if end is earlier), zone-free."""
    s, e = _col(start), _col(end)

    def sod(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    return days_between(s, e).cast("long") * 86400 + sod(e) - sod(s)


def weekday_name(ts: ColumnOrName) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday'), zone-free."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    day = F.dayofweek(F.to_date(_col(ts)))
    return F.when(day.isNotNull(), F.element_at(names, day))


def format_currency(amount: ColumnOrName, symbol: str = "$") -> Column:
    """'$1,234.50': rounded half up to cents with thousands separators.

    Negative amounts read '-$1.00'; NULL stays NULL.
    """
    a = F.round(_col(amount).cast(T.DecimalType(38, 2)), 2)
    sign = F.when(a < 0, F.lit("-" + symbol)).otherwise(F.lit(symbol))
    return F.when(a.isNotNull(), F.concat(sign, F.format_number(F.abs(a), 2)))


def format_percent(ratio: ColumnOrName) -> Column:
    """'8.11%': the ratio times 100, rounded half up to two decimals.

    Thousands get separators ('1,234.00%'); NULL stays NULL.  The ratio is
    taken as a decimal so that half-way cases round up as written.
    """
    r = _col(ratio).cast(T.DecimalType(38, 18))
    pct = F.round(r * F.lit(100), 2)
    return F.when(pct.isNotNull(), F.concat(F.format_number(pct, 2), F.lit("%")))


def haversine_km(
    lat1: ColumnOrName,
    lng1: ColumnOrName,
    lat2: ColumnOrName,
    lng2: ColumnOrName,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance on a sphere of ``radius_km``, a double."""
    p1 = F.radians(_col(lat1).cast("double"))
    p2 = F.radians(_col(lat2).cast("double"))
    dp = p2 - p1
    dl = F.radians(_col(lng2).cast("double") - _col(lng1).cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def is_blank(text: ColumnOrName) -> Column:
    """True when the text is NULL or holds only (Unicode) white space."""
    return F.coalesce(~F.regexp_like(_col(text), F.lit(r"\P{IsWhite_Space}")), F.lit(True))
