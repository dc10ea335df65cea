"""Exact rounding helpers.

Report percentages and money figures are rounded half-up from the exact value.
Doubles cannot do that (``round(23/160*100, 2)`` is 14.37 in binary floating
point but 14.38 exactly), so the helpers work in integers or decimals and only
turn the final, already-rounded value into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money as an exact decimal: the double's shortest decimal text, to the micro-dollar.
MONEY_TYPE = "decimal(38,6)"
_WIDE_INT = "decimal(38,0)"


def money(col: Column) -> Column:
    """A double amount as an exact decimal; NaN, infinities and overflow become null."""
    return F.when(~F.isnan(col), col.try_cast(MONEY_TYPE))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimals or integers, as a decimal integer."""
    return (a - F.pmod(a, b)) / b


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2, factor: int = 1) -> Column:
    """``numerator * factor / denominator`` rounded half-up (away from zero) to ``scale`` places.

    ``numerator`` may be an integer or a decimal column, ``denominator`` a positive
    integer column. Null when either is null or the denominator is zero.
    """
    num = numerator.cast(MONEY_TYPE)
    den = denominator.cast(_WIDE_INT)
    unit = 10**scale
    # q = floor((2 * |num| * factor * unit + den) / (2 * den)) is |value| rounded half-up in units.
    top = F.abs(num) * F.lit(2 * factor * unit) + den
    q = _floor_div(top, den * F.lit(2))
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, (signed.cast(_WIDE_INT) / F.lit(unit)).cast("double"))


def pct_half_up(numerator: Column, denominator: Column) -> Column:
    """Percentage ``numerator * 100 / denominator`` rounded half-up to 2 places; null on a zero denominator."""
    return ratio_half_up(numerator, denominator, scale=2, factor=100)


def round_money_half_up(value: Column, scale: int = 2) -> Column:
    """A decimal value rounded half-up to ``scale`` places, returned as a double."""
    return F.round(value.cast(MONEY_TYPE), scale).cast("double")
