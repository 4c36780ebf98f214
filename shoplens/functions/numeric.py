"""Money, ratio and duration expressions.

Money is stored as DECIMAL(18,2). Ratios are exact decimal quotients that are
rounded once, half away from zero, so that a ratio never goes through two
rounding steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(38,2)"
_EXACT = "decimal(38,18)"
_OPERAND = "decimal(18,2)"


def money(c: Column) -> Column:
    """Round half away from zero to cents.

    The value is first written out as a decimal, so that a double such as
    12.505 (stored as 12.50499...) rounds the way it reads.
    """
    return F.round(c.cast(_EXACT), 2).cast(MONEY)


def ratio(num: Column, den: Column, scale: int = 1, places: int = 2) -> Column:
    """``scale * num / den`` rounded once to ``places``; NULL for a 0 or NULL divisor.

    Both operands are cast to DECIMAL(18,2) first, which keeps the quotient at
    16 fractional digits, so the final rounding sees the exact value.
    """
    n = num.cast(_OPERAND)
    if scale != 1:
        n = n * F.lit(scale).cast("decimal(3,0)")  # wider factors would cost the quotient digits
    return F.round(F.try_divide(n, den.cast(_OPERAND)), places).cast(MONEY)


def pct(num: Column, den: Column) -> Column:
    """Percentage rounded to two places."""
    return ratio(num, den, scale=100)


def fraction(num: Column, den: Column, scale: float = 1.0) -> Column:
    """Unrounded ``scale * num / den`` as a double; NULL for a 0 or NULL divisor."""
    return F.try_divide(num.cast("double") * F.lit(float(scale)), den.cast("double"))


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed time divided by 24 hours, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(86_400_000_000)).cast("long")


def elapsed_days(start: Column, end: Column) -> Column:
    """Elapsed time in days with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000.0)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Elapsed time in hours with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 over none."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))
