"""Numeric helpers: strict integer parsing, unit scaling and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The observation files' mark of a missing value.
MISSING = -9999

# Not ``$``, which also matches before a line break at the end.
_SIGNED_DIGITS = r"\A-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int64(col: Column | str) -> Column:
    """Text to BIGINT, or NULL when it is not a plain integer.

    Surrounding spaces are removed first.  Only an optional minus sign followed
    by digits is accepted (``12.5``, ``NaN``, ``+3`` and the empty string give
    NULL), and values that do not fit a signed 64-bit integer give NULL too.
    """
    t = F.trim(_c(col))
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("bigint"))


def measured(col: Column | str) -> Column:
    """A measure, or NULL where it holds the mark of a missing value."""
    return F.when(_c(col) != MISSING, _c(col))


def tenths(col: Column | str, scale: str = "decimal(12,1)") -> Column:
    """Tenths of a unit to the unit, exactly, as a decimal."""
    return (_c(col).cast("decimal(11,0)") / F.lit(10)).cast(scale)


def rounded_quotient(total: Column, n: Column, scale: int, out: str = "decimal(7,2)") -> Column:
    """``total / (n * scale)`` rounded once, half away from zero, to two decimals; NULL if n is 0.

    Totals of ordinary groups are divided as 64-bit integers, which is far quicker
    than wide decimals.  Only those that might overflow take the decimals.
    """
    short, parts = total.try_cast("bigint"), n * F.lit(scale)
    fits = (F.abs(total) <= F.lit(20_000_000_000_000_000)) & (n <= F.lit(10**18 // scale))
    hundredths = F.call_function("div", F.abs(short) * F.lit(200) + parts, parts * F.lit(2))
    quick = F.when(short < 0, -hundredths).otherwise(hundredths).cast("decimal(38,0)")

    total, n = total.cast("decimal(38,0)"), n.cast("decimal(38,0)")
    den = n * F.lit(scale).cast("decimal(38,0)")
    shifted = F.abs(total) * F.lit(200) + den
    whole = ((shifted - shifted % (den * F.lit(2))) / (den * F.lit(2))).cast("decimal(38,0)")
    signed = F.when(total < 0, -whole).otherwise(whole).cast("decimal(38,0)")
    return F.when(n > 0, (F.when(fits, quick).otherwise(signed) / F.lit(100)).cast(out))


def sum_in_parts(col: Column | str, parts: int) -> Column:
    """Aggregate: exact sum of doubles that are whole numbers of 1/``parts``, in those parts.

    Ordinary values add up as 64-bit integers, far from overflow even for a million
    rows in a group.  Only values beyond any real measurement need wide decimals.
    """
    value = _c(col) * F.lit(parts)
    ordinary = F.abs(_c(col)) <= F.lit(10_000)
    small = F.sum(F.when(ordinary, F.rint(value).cast("bigint")))
    large = F.sum(F.when(~ordinary, F.rint(value).cast("decimal(38,0)")))
    zero = F.lit(0).cast("decimal(38,0)")
    return F.coalesce(small.cast("decimal(38,0)"), zero) + F.coalesce(large, zero)


def rounded_mean(col: Column | str, divisor: int = 1, out: str = "decimal(7,2)",
                 parts: int = 1) -> Column:
    """Aggregate: mean of ``col / divisor`` rounded once, half away from zero, to two decimals.

    The mean is computed from an exact integer sum and count.  A column of
    doubles needs ``parts``: its values are multiples of 1/``parts``.  A group
    without values gives NULL.
    """
    total = F.sum(_c(col)) if parts == 1 else sum_in_parts(col, parts)
    return rounded_quotient(total, F.count(_c(col)), divisor * parts, out)
