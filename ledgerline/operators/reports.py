"""Monthly and weekly reports over the spend and income models.

Every grouping leads with ``budget_id`` so that many ledgers run in one job.
Rows without a date belong to no month or week, so periodic reports leave them
out: report keys are never NULL and weekly totals add up to monthly totals.
Aggregations are partial (map-side) sums; the weekly window runs over weekly
totals, at most one row per budget and week, never over row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators.ranking import top_per_group


def dated(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("date").isNotNull())


def rpt_spend(spend: DataFrame) -> DataFrame:
    """Monthly spend: sum of per-row rounded amount_spent."""
    return (dated(spend).groupBy("budget_id", "year_month", "first_day_of_month")
            .agg(money.money_sum(F.col("amount_spent")).alias("total_spend"))
            .select("budget_id", "first_day_of_month", "year_month", "total_spend"))


def rpt_income(income: DataFrame) -> DataFrame:
    """Monthly income: sum of per-row rounded amount."""
    return (dated(income).groupBy("budget_id", "year_month", "first_day_of_month")
            .agg(money.money_sum(F.col("amount")).alias("total_income"))
            .select("budget_id", "first_day_of_month", "year_month", "total_income"))


def rpt_savings(monthly_income: DataFrame, monthly_spend: DataFrame) -> DataFrame:
    """Savings for months with income; spend-only months have no row."""
    s = monthly_spend.select("budget_id", "year_month", "total_spend")
    joined = monthly_income.join(s, ["budget_id", "year_month"], "left")
    savings = (F.col("total_income") - F.col("total_spend")).cast(money.MODEL_SUM)
    return joined.select(
        "budget_id", "first_day_of_month", "year_month", "total_income", "total_spend",
        savings.alias("total_savings"),
        money.ratio(savings, F.col("total_income")).alias("savings_rate"),
        F.when(savings > 0, F.lit("saved")).alias("savings_status"),
    )


def weekly_totals(spend: DataFrame) -> DataFrame:
    return (dated(spend).groupBy("budget_id", "first_day_of_week")
            .agg(money.money_sum(F.col("amount_spent")).alias("total_spend")))


def week_over_week(weekly: DataFrame) -> DataFrame:
    """Each week next to the previous week that has spend, and the change.

    pct_change = (current - previous) / current; 0 for a zero week even without
    a predecessor; NULL when there is no previous week.
    """
    w = Window.partitionBy("budget_id").orderBy(F.col("first_day_of_week").asc_nulls_last())
    prev = F.lag("total_spend").over(w)
    total = F.col("total_spend")
    change = F.when(total == 0, F.lit(0.0)).otherwise(
        (total - F.col("previous_week_spend")).cast("double") / total.cast("double"))
    return (weekly.withColumn("previous_week_spend", prev)
            .select("budget_id", "first_day_of_week", "total_spend", "previous_week_spend",
                    change.alias("pct_change")))


def top_payee_per_week(spend: DataFrame) -> DataFrame:
    """The payee with the largest weekly spend; ties by name in code-point order."""
    per_payee = (dated(spend).filter(F.col("payee_name").isNotNull())
                 .groupBy("budget_id", "first_day_of_week", "payee_name")
                 .agg(money.money_sum(F.col("amount_spent")).alias("top_payee_spend")))
    return _top_payees(per_payee)


def _top_payees(per_payee: DataFrame) -> DataFrame:
    top = top_per_group(per_payee, ["budget_id", "first_day_of_week"],
                        [F.col("top_payee_spend").desc_nulls_last(), F.col("payee_name").asc()])
    return top.select("budget_id", "first_day_of_week",
                      F.col("payee_name").alias("top_payee_name"), "top_payee_spend")


def rpt_weekly_spend(spend: DataFrame) -> DataFrame:
    return _weekly_report(weekly_totals(spend), top_payee_per_week(spend))


def weekly_report_from_sums(sums: DataFrame) -> DataFrame:
    """The weekly report from partial sums per budget, week and payee, as ``history.signed_changes`` gives them."""
    def summed(*keys: str) -> DataFrame:
        total = F.when(F.sum("amounts") > 0, F.sum("amount")).cast(money.MODEL_SUM)
        return sums.groupBy(*keys).agg(total.alias("total_spend"), F.sum("rows").alias("rows")).filter("rows > 0")

    week = ["budget_id", "first_day_of_week"]
    per_payee = summed(*week, "payee_name").withColumnRenamed("total_spend", "top_payee_spend")
    return _weekly_report(summed(*week).drop("rows"), _top_payees(per_payee))


def _weekly_report(totals: DataFrame, top: DataFrame) -> DataFrame:
    wow = week_over_week(totals)
    return (wow.join(top, ["budget_id", "first_day_of_week"], "left")
            .select("budget_id", "first_day_of_week", "total_spend", "previous_week_spend",
                    "pct_change", "top_payee_name", "top_payee_spend"))


def category_month_spend(spend: DataFrame) -> DataFrame:
    return (dated(spend).groupBy("budget_id", "year_month", "first_day_of_month", "category_name")
            .agg(money.money_sum(F.col("amount_spent")).alias("total_spend"),
                 F.count(F.lit(1)).alias("transaction_count"))
            .select("budget_id", "year_month", "first_day_of_month", "category_name",
                    "total_spend", "transaction_count"))


def payee_month_spend(spend: DataFrame) -> DataFrame:
    """Spend and row count per budget, month and exact (corrected) payee name."""
    return (dated(spend).groupBy("budget_id", "year_month", "first_day_of_month", "payee_name")
            .agg(money.money_sum(F.col("amount_spent")).alias("total_spend"),
                 F.count(F.lit(1)).alias("transaction_count"))
            .select("budget_id", "year_month", "first_day_of_month", "payee_name",
                    "total_spend", "transaction_count"))


def category_budget_variance(monthly: DataFrame, months: int = 3,
                             jump: float = 0.5) -> DataFrame:
    """Each month's category spend against the mean of the previous calendar months.

    ``monthly`` is ``category_month_spend``. prior_avg_spend is the mean over the
    ``months`` calendar months before, months without spend counting as 0, and
    NULL when none of them has spend; change_ratio is relative to that mean and
    ``is_jump`` flags a rise above ``jump``. Each month's spend is sent to the
    months it precedes and summed there, so no window spans a category's history.
    """
    keys = ["budget_id", "category_name"]
    ahead = monthly.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"), "total_spend",
        "first_day_of_month").select(
        *keys, F.add_months(F.col("first_day_of_month"), F.col("k")).alias("first_day_of_month"),
        "total_spend")
    prior = (ahead.groupBy(*keys, "first_day_of_month")
             .agg(F.sum("total_spend").alias("__prior_sum")))
    joined = monthly.join(prior, [*keys, "first_day_of_month"], "left")
    avg = (F.col("__prior_sum") / F.lit(months)).cast("decimal(28,2)")
    change = money.ratio(F.col("total_spend") - avg, avg)
    return joined.select(
        "budget_id", "year_month", "first_day_of_month", "category_name", "total_spend",
        avg.alias("prior_avg_spend"), change.alias("change_ratio"),
        F.coalesce(change > F.lit(jump), F.lit(False)).alias("is_jump"))


def fee_subscription_monthly(spend_tagged: DataFrame) -> DataFrame:
    """Monthly spend per tag; a row can count in several sums; 0.00 when none."""
    zero = F.lit(0).cast(money.MODEL_SUM)

    def tagged_sum(column: str, tag: str):
        return F.coalesce(money.money_sum(
            F.when(F.col(column) == tag, F.col("amount_spent"))), zero)

    return (dated(spend_tagged).groupBy("budget_id", "year_month")
            .agg(tagged_sum("fee_category", "recurring fees").alias("recurring_fee_spend"),
                 tagged_sum("subscription_category", "subscription").alias("subscription_spend"),
                 tagged_sum("credit_card_fee_category", "credit card fee")
                 .alias("credit_card_fee_spend")))
