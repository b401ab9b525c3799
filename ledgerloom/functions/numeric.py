"""Sums, percentages, rounding and money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sums of money keep two decimals and enough digits for any ledger.
MONEY_SUM_TYPE = DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money_sum(c: Column | str) -> Column:
    """Cast a decimal sum to ``decimal(38,2)``."""
    return _col(c).cast(MONEY_SUM_TYPE)


def round_half_away(c: Column | str, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    The value is scaled to an integer first and rounded there, which gives the same
    answer as other engines on ratios that land on a half; rounding at the decimal
    position directly follows the double's binary expansion instead. Adding 0.0 turns
    a negative zero into zero.
    """
    scale = float(10**digits)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def percent(numerator: Column | str, denominator: Column | str, digits: int | None = 1) -> Column:
    """``100 * numerator / denominator`` in double; null when the denominator is 0 or null."""
    ratio = F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))
    ratio = F.when(_col(denominator) != 0, ratio)
    return ratio if digits is None else round_half_away(ratio, digits)


def money_text(c: Column | str, from_double: bool = False) -> Column:
    """Money as dashboard text: ``$``, a minus for negatives, comma thousands, two decimals.

    ``-1234.5`` becomes ``$-1,234.50``. Decimal money is formatted exactly, whatever its
    size. A double (such as a mean) is first rounded to cents, halves away from zero, and
    anything that rounds to zero shows as ``$0.00``.
    """
    c = _col(c)
    if from_double:
        cents = F.round(c.cast("double") * F.lit(100.0), 0)
        magnitude = F.format_number(F.abs(cents) / F.lit(100.0), 2)
        negative = cents < 0
    else:
        amount = c.cast("decimal(38,2)")
        magnitude = F.format_number(F.abs(amount), 2)
        negative = amount < 0
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit("$"), sign, magnitude)


def percent_text(c: Column | str, signed: bool = False) -> Column:
    """A percentage as ``12.3%`` or ``-4.0%``, with ``signed`` as ``+12.3%``; ``N/A`` when null."""
    shown = F.format_string("%+.1f%%" if signed else "%.1f%%", round_half_away(c))
    return F.when(_col(c).isNull(), F.lit("N/A")).otherwise(shown)
