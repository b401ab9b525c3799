"""Sources and sinks: statement tables, CSV exports, the published table."""

from ledgerloom.sources.tables import (
    read_accounts,
    read_bank_lines,
    read_card_lines,
    read_rules,
    read_standing_orders,
    read_table,
)

__all__ = [
    "read_accounts",
    "read_bank_lines",
    "read_card_lines",
    "read_rules",
    "read_standing_orders",
    "read_table",
]
