"""The twelve ledger models as one composition, and their declared key checks.

raw ledger -> staged -> transactions -> spend / income -> monthly and weekly
reports; transactions -> card usage, utilities, purchase frequency, forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.rules import Rules
from ledgerline.operators import accounts, cadence, enrich, models, reports, staging

MODEL_NAMES = [
    "stage_transactions", "transactions", "spend", "income", "card_usage", "utilities",
    "transaction_frequency", "next_projected_date", "rpt_spend", "rpt_income",
    "rpt_savings", "rpt_weekly_spend",
]


def transactions(raw: DataFrame, rules: Rules) -> DataFrame:
    """The enriched transactions model from the raw ledger."""
    return enrich.enrich(staging.stage(raw, rules), rules)


def frequency(tx: DataFrame, rules: Rules) -> DataFrame:
    tracked = cadence.select_categories(tx, rules.frequency)
    return cadence.transaction_frequency(tracked)


def models_of_transactions(tx: DataFrame, rules: Rules, as_of) -> dict[str, DataFrame]:
    """The models made from the stored transactions model."""
    spend = models.spend(tx)
    income = models.income(tx)
    return {
        "spend": spend,
        "income": income,
        "card_usage": accounts.card_usage(tx, as_of),
        "utilities": cadence.utilities_changes(tx, rules),
        "transaction_frequency": frequency(tx, rules),
        "rpt_spend": reports.rpt_spend(spend),
        "rpt_income": reports.rpt_income(income),
        "rpt_weekly_spend": reports.rpt_weekly_spend(spend),
    }


def models_of_reports(stored: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The models made from other stored models: savings from both monthly reports, the forecast from the gaps."""
    return {
        "next_projected_date": cadence.next_projected_date(stored["transaction_frequency"], as_of),
        "rpt_savings": reports.rpt_savings(stored["rpt_income"], stored["rpt_spend"]),
    }


def checked_models(tx: DataFrame) -> dict[str, DataFrame]:
    """The six models that carry declared key checks, from the transactions model."""
    spend = models.spend(tx)
    income = models.income(tx)
    monthly_spend = reports.rpt_spend(spend)
    monthly_income = reports.rpt_income(income)
    return {
        "transactions": tx, "spend": spend, "income": income,
        "rpt_spend": monthly_spend, "rpt_income": monthly_income,
        "rpt_savings": reports.rpt_savings(monthly_income, monthly_spend),
    }
