"""Exact decimal arithmetic for ratios and means that reports round or cut.

Spark's decimal division keeps a limited scale and rounds, so a value such as
4.9999999 can become 5.000000 before a later truncation.  These helpers work
on whole numbers (sums of unscaled values, counts) with integer division,
which Spark evaluates exactly, and only then scale down.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import ColumnOrName, _col, idiv


def scale_down(unscaled: ColumnOrName, places: int, precision: int = 38) -> Column:
    """Whole number ``unscaled`` times 10^-places, as decimal(precision, places)."""
    step = F.lit(Decimal(1).scaleb(-places)).cast(T.DecimalType(places + 1, places))
    value = _col(unscaled).cast(T.DecimalType(20, 0)) * step
    return value.cast(T.DecimalType(precision, places))


def ratio_round_half_up(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """num / den rounded half away from zero to ``places``, as unscaled long.

    Both inputs are whole numbers; the result is NULL when den is 0 or NULL.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    scale = 10**places
    q = idiv(F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def ratio_truncated(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """num / den truncated toward zero to ``places``, as unscaled long.

    Inputs may be decimals of the same scale (money) or whole numbers; the
    division is exact.  NULL when den is 0 or NULL.
    """
    n, d = _col(num), _col(den)
    return F.when(d != 0, idiv(n * F.lit(10**places), d))


def mean_round_half_up(c: ColumnOrName, places: int) -> Column:
    """Aggregate: mean of an integer column rounded half up, as a decimal.

    The exact mean of the non-NULL values rounded half away from zero to
    ``places`` decimals; NULL when there are none.
    """
    c = _col(c)
    return scale_down(ratio_round_half_up(F.sum(c), F.count(c), places), places)


def unscaled(c: ColumnOrName, scale: int) -> Column:
    """A decimal of scale ``scale`` as the whole number of its smallest units, decimal(38,0)."""
    return (_col(c) * F.lit(10**scale)).cast(T.DecimalType(38, 0))


def mean_from_unscaled_sum(total: ColumnOrName, n: ColumnOrName, scale: int) -> Column:
    """Exact mean total / n of unscaled values, rounded half away from zero; NULL when n is 0."""
    total, n = _col(total), _col(n)
    q = idiv(F.abs(total) * 2 + n, n * 2)
    return F.when(n > 0, scale_down(F.signum(total).cast("long") * q, scale, 18 + scale))


def decimal_mean_round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Aggregate: exact mean of a decimal column of scale ``scale``.

    The mean keeps the input's scale, rounded half away from zero; it is
    NULL when the group has no non-NULL value.  Sums run on unscaled whole
    numbers in decimal(38,0), so nothing is lost however many rows a group has.
    """
    c = _col(c)
    return mean_from_unscaled_sum(F.sum(unscaled(c, scale)), F.count(c), scale)
