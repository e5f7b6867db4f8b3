"""The spend and income models: disjoint row-level subsets of the transactions model.

Both tests are SQL-style: a NULL category or payee makes them unknown, so such
rows are in neither model. An empty payee is a payee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import week_start
from ledgerline.functions.rules import Rules
from ledgerline.operators import enrich, staging

STARTING_BALANCE = "Starting Balance"

SPEND_COLUMNS = [
    "id", "budget_id", "date", "first_day_of_month", "first_day_of_week", "year_month",
    "payee_name", "import_payee_name", "amount", "amount_spent", "cleared", "memo",
    "category_name", "account_name", "transaction_type", "load_timestamp_ct",
]
INCOME_COLUMNS = [c for c in SPEND_COLUMNS if c != "first_day_of_week"]


def _inflow(category: Column) -> Column:
    return F.lower(category).contains("ready to assign")


def is_spend() -> Column:
    return (~_inflow(F.col("category_name"))
            & (F.col("payee_name") != F.lit(STARTING_BALANCE))
            & (F.col("transaction_type") == F.lit("non-transfer")))


def is_income() -> Column:
    return (_inflow(F.col("category_name"))
            & (F.col("payee_name") != F.lit(STARTING_BALANCE))
            & (F.col("transaction_type") != F.lit("transfer")))


def spend(tx: DataFrame) -> DataFrame:
    """Spending rows: refunds kept; income, starting balances and transfers out."""
    return tx.filter(is_spend()).select(*SPEND_COLUMNS)


def income(tx: DataFrame) -> DataFrame:
    """Inflow-category rows other than starting balances and transfers; interest counts."""
    return tx.filter(is_income()).select(*INCOME_COLUMNS)


def weekly_spend_places(rows: DataFrame, rules: Rules, keep: list[str]) -> DataFrame:
    """Every ledger row with the week and amount it counts for in the weekly totals; both NULL if in none."""
    typed = staging.correct_payees(rows, rules).withColumn(
        "transaction_type", enrich.transaction_type(F.col("payee_name")))
    counts = F.coalesce(staging.is_settled(typed) & is_spend(), F.lit(False))
    amount_spent = enrich.currency_columns(F.col("amount"))[1]
    return typed.select("id", "budget_id", *keep, F.when(counts, week_start(F.col("date"))).alias("first_day_of_week"),
                        F.when(counts, amount_spent).alias("amount_spent"))
