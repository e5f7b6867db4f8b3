"""Ledger analytics on Spark.

Budgeting-ledger ELT expressed as DataFrame functions: landed API payloads are
validated and upserted into a keyed ledger, the ledger is cleaned, enriched and
classified, and the monthly, weekly, account, cadence, ad-hoc and chat reports
are computed from it. Every operator is a function from DataFrames to a
DataFrame; only ``sources``, ``plans`` and ``streaming`` perform I/O.
"""

from ledgerline.functions.rules import Rules

__all__ = ["Rules"]
