"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside the JVM and
whole-stage code generation; none of them is a Python UDF.
"""

from ledgerloom.functions.text import (
    WHITESPACE_CLASS,
    is_blank,
    normalize_description,
    strip_outer_whitespace,
)
from ledgerloom.functions.parse import (
    AMOUNT_TYPE,
    parse_amount,
    parse_day_first_date,
)
from ledgerloom.functions.numeric import (
    money_text,
    percent,
    round_half_away,
    percent_text,
    to_money_sum,
)
from ledgerloom.functions.dates import format_day_first, month_key

__all__ = [
    "WHITESPACE_CLASS",
    "is_blank",
    "normalize_description",
    "strip_outer_whitespace",
    "AMOUNT_TYPE",
    "parse_amount",
    "parse_day_first_date",
    "money_text",
    "percent",
    "round_half_away",
    "percent_text",
    "to_money_sum",
    "format_day_first",
    "month_key",
]
