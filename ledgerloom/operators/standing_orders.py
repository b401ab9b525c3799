"""Checks that the bookings of standing orders reached the account.

Which transaction is still free depends on the bookings served before, which no join or
window expresses. Bookings and the transactions with their text are therefore sorted by
account, text and date, and each task walks through its part. It remembers only a few days.
"""

from __future__ import annotations

import datetime
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import normalize_description
from ledgerloom.operators.passes import DAY, LONG, MONEY, TEXT, walk_sorted

MAX_DAYS_LATE = 3

_COLUMNS = {
    "account_id": LONG,
    "description": TEXT,
    "order_id": LONG,
    "due_date": DAY,
    "due_amount": MONEY,
    "booked_date": DAY,
    "booked_amount": MONEY,
    "status": TEXT,
}


def serve_bookings(rows: Iterator[tuple], status: str, days: int = MAX_DAYS_LATE) -> Iterator[tuple]:
    """Give each booking in turn the earliest free transaction, at most ``days`` days after it.

    ``rows`` have the columns of ``_COLUMNS``: bookings without a transaction and transactions
    without a booking, by date. A served booking becomes one row with ``status``; all others,
    and those served earlier, come out as they are.
    """
    reach = datetime.timedelta(days=days)
    waiting: deque[tuple] = deque()
    free: deque[tuple] = deque()

    def settle(today: datetime.date) -> Iterator[tuple]:
        # Every transaction that these bookings can take has been read.
        while waiting and waiting[0][3] + reach < today:
            booking = waiting.popleft()
            while free and free[0][5] < booking[3]:
                yield free.popleft()
            yield (*booking[:5], *free.popleft()[5:7], status) if free else booking
        oldest = waiting[0][3] if waiting else today
        while free and free[0][5] < oldest:
            yield free.popleft()

    for row in rows:
        if row[7]:
            yield row
            continue
        yield from settle(row[3] or row[5])
        (waiting if row[3] else free).append(row)
    yield from settle(datetime.date.max)


def _round(rows: DataFrame, status: str, key: Callable[[tuple], tuple]) -> DataFrame:
    def walk(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        return (row for _, group in groupby(sorted_rows, key) for row in serve_bookings(group, status))

    return walk_sorted(rows, walk, _COLUMNS)


def check_standing_orders(bookings: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every due booking with its transaction: ``booked``, ``other_amount`` or ``missing``.

    ``bookings`` are those of :func:`~ledgerloom.operators.schedules.expand_schedules`. A
    transaction serves one booking of its account and text, on the due date or up to three days
    later. Equal amounts are served first, then what is left over, whatever the amounts.
    """
    due = bookings.select(
        "account_id",
        normalize_description(F.col("description")).alias("description"),
        "order_id",
        F.col("date").alias("due_date"),
        F.col("amount").cast("decimal(18,2)").alias("due_amount"),
        F.lit(None).cast("date").alias("booked_date"),
        F.lit(None).cast("decimal(18,2)").alias("booked_amount"),
        F.lit(None).cast("string").alias("status"),
    )
    texts = due.select("account_id", "description").distinct()
    transactions = ledger.join(texts, ["account_id", "description"], "left_semi").select(
        "account_id", "description", F.col("date").alias("booked_date"), F.col("amount").alias("booked_amount")
    )
    date, amount = F.coalesce("due_date", "booked_date"), F.coalesce("due_amount", "booked_amount")
    text, turn = ["account_id", "description"], [date, F.col("order_id"), F.col("booked_amount")]
    rows = due.unionByName(transactions, allowMissingColumns=True).repartition(*text)
    # Both rounds find all rows of an account and text in one task.
    by_amount = rows.sortWithinPartitions(*text, amount, *turn)
    equal = _round(by_amount, "booked", lambda row: (*row[:2], row[6] if row[4] is None else row[4]))
    served = _round(equal.sortWithinPartitions(*text, *turn), "other_amount", lambda row: row[:2])
    return served.where("order_id is not null").join(accounts.select("account_id", "household_id"), "account_id", "left").select(
        "order_id",
        "due_date",
        "account_id",
        "household_id",
        "due_amount",
        F.coalesce("status", F.lit("missing")).alias("status"),
        "booked_date",
        "booked_amount",
    )
