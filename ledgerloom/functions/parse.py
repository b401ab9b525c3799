"""Strict parsers for the text that statement exports carry.

Both parsers return null for text they do not accept, so callers can tell a rejected
value from a parsed one with ``isNull`` and decide whether to quarantine the line or
fail the job. Nothing here raises, which keeps one bad line from killing a stage and
lets the rejection be counted before any filter Catalyst might move ahead of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is two decimals in one currency; 18 digits cover any statement amount exactly.
AMOUNT_TYPE = DecimalType(18, 2)

# Day-first dates: day and month of one or two digits, a four-digit year.
_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# After commas are deleted: optional minus, digits, optional point with one or two digits.
_AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: Column | str) -> Column:
    """Parse ``d/m/yyyy`` text into a date; null unless it is a real calendar date.

    The shape check comes first because the cast alone would also accept other texts; the cast
    then rejects dates such as 30/02. Casting ``yyyy-m-d`` is faster than parsing by a pattern.
    """
    c = _col(c)
    day, month = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    return F.when(c.rlike(_DATE_SHAPE), F.concat_ws("-", F.substring(c, -4, 4), month, day).try_cast("date"))


def parse_amount(c: Column | str) -> Column:
    """Parse signed money text such as ``-1,250.00`` into ``decimal(18,2)``.

    Every comma is deleted first. Empty, null, malformed (``-12.34.5``) or
    out-of-range text gives null.
    """
    cleaned = F.replace(_col(c), F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(_AMOUNT_SHAPE), cleaned.try_cast(AMOUNT_TYPE))
