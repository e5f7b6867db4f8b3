"""DataFrame-to-DataFrame operators of the ledger models and reports."""
