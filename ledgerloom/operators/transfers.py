"""Pairs the two legs of transfers between the accounts of one household.

Which leg is free depends on the pairs made before it, which no join or window expresses.
The legs are therefore sorted by household, amount and date, and each task walks through
its part once. It remembers only legs of the last few days, however many a key has.
"""

from __future__ import annotations

import datetime
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import month_key
from ledgerloom.schema import TRANSFER

MAX_DAYS_APART = 3
OUTPUT_ROWS = 10_000

_PAIRS = (
    "household_id bigint, amount decimal(18,2), status string, out_id bigint, out_account_id bigint, "
    "out_date date, in_id bigint, in_account_id bigint, in_date date"
)
_NO_LEG = (None, None, None)


def pair_legs(legs: Iterator[tuple], days: int = MAX_DAYS_APART) -> Iterator[tuple]:
    """``(out leg, in leg)`` for the legs of one household and amount; None for a missing one.

    ``legs`` are ``(date, id, account, leaves)`` by date, then id. Each out leg in turn takes
    the first free in leg of another account that is at most ``days`` days away.
    """
    reach = datetime.timedelta(days=days)
    waiting: deque[tuple] = deque()
    free: dict[int, deque[tuple]] = defaultdict(deque)

    def too_old(oldest: datetime.date) -> Iterator[tuple]:
        for legs_of_account in free.values():
            while legs_of_account and legs_of_account[0][0] < oldest:
                yield None, legs_of_account.popleft()

    def settle(today: datetime.date) -> Iterator[tuple]:
        # Every in leg that these out legs can take has been read.
        while waiting and waiting[0][0] + reach < today:
            out = waiting.popleft()
            yield from too_old(out[0] - reach)
            partner = min((q[0] for account, q in free.items() if q and account != out[2]), default=None)
            if partner:
                free[partner[2]].popleft()
            yield out, partner
        yield from too_old((waiting[0][0] if waiting else today) - reach)

    for date, number, account, leaves in legs:
        yield from settle(date)
        (waiting if leaves else free[account]).append((date, number, account))
    yield from settle(datetime.date.max - reach)


def _pair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    schema = pa.schema(
        [("household_id", pa.int64()), ("amount", pa.decimal128(18, 2)), ("status", pa.string())]
        + [(f"{leg}_{name}", kind) for leg in ("out", "in")
           for name, kind in (("id", pa.int64()), ("account_id", pa.int64()), ("date", pa.date32()))]
    )

    def pairs() -> Iterator[tuple]:
        for (household, amount), legs in groupby(rows, key=lambda row: row[:2]):
            for out, into in pair_legs(row[2:] for row in legs):
                status = "paired" if out and into else "out_only" if out else "in_only"
                out, into = out or _NO_LEG, into or _NO_LEG
                yield household, amount, status, out[1], out[2], out[0], into[1], into[2], into[0]

    found = pairs()
    while part := list(islice(found, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*part), schema)], schema=schema
        )


def match_transfers(transactions: DataFrame) -> DataFrame:
    """Every transfer leg once: with its partner, or alone as ``out_only`` or ``in_only``.

    Legs are rows of the published table with category ``Transfer`` and an amount other than
    0. A leg without a partner may hide real spending or income.
    """
    legs = transactions.where((F.col("category") == TRANSFER) & (F.col("amount") != 0)).select(
        "household_id",
        F.abs("amount").cast("decimal(18,2)").alias("amount"),
        "date",
        "id",
        "account_id",
        (F.col("amount") < 0).alias("leaves"),
    )
    placed = legs.repartition("household_id", "amount").sortWithinPartitions("household_id", "amount", "date", "id")
    return placed.mapInArrow(_pair_sorted, _PAIRS)


def transfer_follow_up(legs: DataFrame) -> DataFrame:
    """Unpaired legs of :func:`match_transfers` per household and month of the leg, with their sums.

    ``net_outflow`` is positive when more money left the known accounts than came in.
    """
    out = F.col("status") == "out_only"

    def spent(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")

    per_month = (
        legs.where("status <> 'paired'")
        .groupBy("household_id", month_key(F.coalesce("out_date", "in_date")).alias("month"))
        .agg(
            F.count_if(out).alias("out_legs"),
            spent(out).alias("out_amount"),
            F.count_if(~out).alias("in_legs"),
            spent(~out).alias("in_amount"),
        )
    )
    return per_month.withColumn("net_outflow", (F.col("out_amount") - F.col("in_amount")).cast("decimal(38,2)"))
