"""DataFrame-to-DataFrame operators of the ledger: ingest, combine, rules, reports."""
