"""Standing-order bookings against transactions: a made-up case by hand, all tables by brute force."""

from __future__ import annotations

import datetime
from decimal import Decimal

from ledgerloom.operators.standing_orders import check_standing_orders
from ledgerloom.plans import jobs
from ledgerloom.sources import read_accounts


def _day(number):
    return datetime.date(2025, 3, number)


def test_equal_amounts_are_served_first(spark):
    # Made-up bookings and transactions of one account.
    bookings = spark.createDataFrame(
        [(1, _day(1), 7, Decimal("-10.00"), " rent "), (2, _day(2), 7, Decimal("-20.00"), "Rent"),
         (3, _day(9), 7, Decimal("-10.00"), "RENT"), (4, _day(2), 7, Decimal("-10.00"), "GYM")],
        "order_id long, date date, account_id long, amount decimal(18,2), description string",
    )
    ledger = spark.createDataFrame(
        [(7, _day(2), Decimal("-20.00"), "RENT"), (7, _day(4), Decimal("-11.00"), "RENT"), (7, _day(8), Decimal("-10.00"), "RENT"),
         (8, _day(2), Decimal("-10.00"), "GYM"), (7, _day(2), Decimal("-10.00"), None)],
        "account_id long, date date, amount decimal(18,2), description string",
    )
    accounts = spark.createDataFrame([(7, 70)], "account_id long, household_id long")
    found = {r["order_id"]: tuple(r)[1:] for r in check_standing_orders(bookings, ledger, accounts).collect()}
    assert found == {
        1: (_day(1), 7, 70, Decimal("-10.00"), "other_amount", _day(4), Decimal("-11.00")),
        2: (_day(2), 7, 70, Decimal("-20.00"), "booked", _day(2), Decimal("-20.00")),
        3: (_day(9), 7, 70, Decimal("-10.00"), "missing", None, None),
        4: (_day(2), 7, 70, Decimal("-10.00"), "missing", None, None),
    }


def test_check_matches_brute_force(spark, small):
    bookings = jobs.expand_schedules(spark, small).collect()
    ledger = jobs.staged_bank_lines(spark, small).where("date is not null and amount is not null")
    free = {tuple(r) for r in ledger.select("account_id", "description", "date", "amount").distinct().collect() if r[1] is not None}
    free = sorted(free, key=lambda t: (t[2], t[3]))
    households = {r["account_id"]: r["household_id"] for r in read_accounts(spark, small).collect()}
    left, want = sorted(bookings, key=lambda b: (b["date"], b["order_id"])), set()
    for status in ("booked", "other_amount", "missing"):
        still = []
        for b in left:
            text = b["description"].strip().upper()
            fits = (
                t for t in free
                if t[:2] == (b["account_id"], text) and 0 <= (t[2] - b["date"]).days <= 3
                and (status != "booked" or t[3] == b["amount"])
            )
            taken = None if status == "missing" else next(fits, None)
            if taken is None and status != "missing":
                still.append(b)
                continue
            if taken:
                free.remove(taken)
            booked = taken[2:] if taken else (None, None)
            want.add((b["order_id"], b["date"], b["account_id"], households.get(b["account_id"]), b["amount"], status, *booked))
        left = still
    got = [tuple(r) for r in jobs.standing_order_check(spark, small).collect()]
    assert len(got) == len(bookings) and set(got) == want
