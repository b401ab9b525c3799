"""Household transaction-ledger analytics on Spark.

Raw bank and card statement lines go in; a de-duplicated, categorised
``transactions`` table and the reports built on it come out. Every operator is a
``DataFrame -> DataFrame`` function made of Spark's own expressions, so the same
code serves one household or millions of accounts.

Layout:

* ``ledgerloom.functions`` - column expressions (parsing, text clean-up, rounding, formatting)
* ``ledgerloom.sources``   - reading statement tables and CSV exports, writing tables and statements
* ``ledgerloom.operators`` - ingest, combine, categorise, audit, analytics, balances, schedules
* ``ledgerloom.plans``     - whole jobs over a dataset root: build, publish, report, merge, re-categorise
* ``ledgerloom.streaming`` - continuous ingest of statement exports with Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
