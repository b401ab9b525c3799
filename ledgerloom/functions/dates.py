"""Date keys and formats used in reports and statement files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text, which sorts chronologically."""
    return F.date_format(_col(c), "yyyy-MM")


def format_day_first(c: Column | str) -> Column:
    """A date as ``dd/MM/yyyy``, the layout the banks export."""
    return F.date_format(_col(c), "dd/MM/yyyy")
