"""Why the chat bot's monthly totals and the spend report differ.

The bot adds up all rows that aren't deleted; the report counts settled spending only. Every row the
bot counts gets the first reason that keeps it out of the report, or ``spend`` if nothing does, so the
two totals are the sums of the same table's two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import year_month
from ledgerline.functions.rules import Rules
from ledgerline.operators import enrich, staging
from ledgerline.operators.models import STARTING_BALANCE, is_income
from ledgerline.operators.reports import dated


def counting_reason() -> Column:
    """Where a row with its corrected payee and transaction type ends up; the first that applies."""
    kind = F.col("transaction_type")
    return (F.when(~F.coalesce(F.col("cleared").isin(*staging.SETTLED), F.lit(False)), "unsettled")
            .when(kind == "transfer", "transfer")
            .when(F.col("payee_name") == STARTING_BALANCE, "starting balance")
            .when(F.col("payee_name").isNull(), "no payee")
            .when(F.col("category_name").isNull(), "no category")
            .when(is_income(), "income")
            .when(kind == "interest", "interest")
            .otherwise("spend"))


def reconcile_bot_and_reports(raw: DataFrame, rules: Rules) -> DataFrame:
    """Rows and money per budget, month and reason, as the bot and as the spend report count them.

    Rows without a date or marked as deleted are in neither total. A missing amount counts as 0.
    """
    counted = dated(raw).filter(F.col("deleted").isNull() | ~F.col("deleted"))
    typed = staging.correct_payees(counted, rules).withColumn(
        "transaction_type", enrich.transaction_type(F.col("payee_name")))
    thousandths = F.coalesce(F.col("amount"), F.lit(0))
    spent = F.when(F.col("reason") == "spend", enrich.currency_columns(thousandths)[1]).otherwise(F.lit(0))
    return (typed.select("budget_id", year_month(F.col("date")).alias("year_month"),
                         counting_reason().alias("reason"), "amount")
            .groupBy("budget_id", "year_month", "reason")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 money.sum_outflow_dollars(thousandths).alias("bot_dollars"),
                 money.money_sum(spent).alias("report_dollars")))
