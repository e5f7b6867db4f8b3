"""The account usage model (card_usage) and its parts.

Usage rows are enriched rows whose ``deleted`` is exactly false and whose type is
not transfer, so figures are net outflow (income, interest and starting balances
count). Accounts are keyed by (budget_id, account_id, account_name): a renamed
account is two groups, and NULL key values form groups of their own.

Plan shape of ``card_usage``: usage rows are pre-aggregated once to (account,
payee, category), carrying sums, counts, first and last dates and each group's
latest row. That aggregate, far smaller than the ledger, is written once as a
table in a run folder under the shared checkpoint folder and every per-account
table is derived from it, so the ledger is scanned once and a lost executor
never forces a rescan. Rankings are
``row_number() == 1`` windows, which Spark pre-limits before the shuffle, and
the joins combine tables with one row per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import as_date
from ledgerline.operators.ranking import top_per_group
from ledgerline.session import run_dir

ACCOUNT = ["budget_id", "account_id", "account_name"]


def usage_rows(tx: DataFrame) -> DataFrame:
    return tx.filter((F.col("deleted") == F.lit(False))
                     & (F.col("transaction_type") != F.lit("transfer")))


def _month_bounds(as_of: dt.date | str) -> tuple[Column, Column]:
    d = F.lit(as_date(as_of))
    return F.trunc(d, "month"), F.last_day(d)


def in_month(as_of) -> Column:
    lo, hi = _month_bounds(as_of)
    return F.col("date").between(lo, hi)


def account_figures(usage: DataFrame, as_of) -> DataFrame:
    """Lifetime and current-month figures per account in one aggregation."""
    this_month = in_month(as_of)
    return (usage.groupBy(*ACCOUNT).agg(
        money.money_sum(F.col("amount_spent")).alias("total_lifetime_spend"),
        F.count(F.lit(1)).alias("total_lifetime_transaction_count"),
        F.max("date").alias("last_used_date"),
        F.min("date").alias("first_used_date"),
        money.money_sum(F.when(this_month, F.col("amount_spent"))).alias("current_month_spend"),
        F.count(F.when(this_month, F.lit(1))).alias("current_month_transaction_count"),
    ).withColumn("days_since_last_use",
                 F.datediff(F.lit(as_date(as_of)), F.col("last_used_date"))))


def account_lifetime(usage: DataFrame, as_of) -> DataFrame:
    return account_figures(usage, as_of).select(
        *ACCOUNT, "total_lifetime_spend", "total_lifetime_transaction_count",
        "last_used_date", "first_used_date", "days_since_last_use")


def account_current_month(usage: DataFrame, as_of) -> DataFrame:
    return (usage.filter(in_month(as_of)).groupBy(*ACCOUNT).agg(
        money.money_sum(F.col("amount_spent")).alias("current_month_spend"),
        F.count(F.lit(1)).alias("current_month_transaction_count")))


def group_totals(usage: DataFrame, by: str = "payee_name") -> DataFrame:
    """Spend and row count per account and non-null ``by`` value."""
    return (usage.filter(F.col(by).isNotNull()).groupBy(*ACCOUNT, by).agg(
        money.money_sum(F.col("amount_spent")).alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count")))


def top_payee_by_spend(totals: DataFrame) -> DataFrame:
    top = top_per_group(totals, ACCOUNT, [F.col("total_spend").desc_nulls_last(),
                                          F.col("payee_name").asc()])
    return top.select(*ACCOUNT, F.col("payee_name").alias("top_payee_name"),
                      F.col("total_spend").alias("top_payee_spend"))


def top_payee_by_count(totals: DataFrame) -> DataFrame:
    top = top_per_group(totals, ACCOUNT, [F.col("transaction_count").desc(),
                                          F.col("payee_name").asc()])
    return top.select(*ACCOUNT, F.col("payee_name").alias("top_payee_by_count_name"),
                      F.col("transaction_count").alias("top_payee_by_count_transactions"))


def last_transaction(usage: DataFrame) -> DataFrame:
    """Each account's latest dated row, ties by id ascending."""
    top = top_per_group(usage, ACCOUNT, [F.col("date").desc_nulls_last(), F.col("id").asc()])
    return top.select(*ACCOUNT,
                      F.col("payee_name").alias("last_transaction_payee_name"),
                      F.col("amount_spent").alias("last_transaction_amount"),
                      F.col("date").alias("last_transaction_date"))


def category_totals(usage: DataFrame, as_of) -> DataFrame:
    """Per account and category: all-time sum, and sum and count within the month."""
    this_month = in_month(as_of)
    return (usage.filter(F.col("category_name").isNotNull())
            .groupBy(*ACCOUNT, "category_name").agg(
                money.money_sum(F.col("amount_spent")).alias("total_spend"),
                money.money_sum(F.when(this_month, F.col("amount_spent"))).alias("month_spend"),
                F.count(F.when(this_month, F.lit(1))).alias("month_count")))


def top_category_all_time(cat_totals: DataFrame) -> DataFrame:
    top = top_per_group(cat_totals, ACCOUNT, [F.col("total_spend").desc_nulls_last(),
                                              F.col("category_name").asc()])
    return top.select(*ACCOUNT, F.col("category_name").alias("top_category_all_time"),
                      F.col("total_spend").alias("top_category_all_time_spend"))


def top_category_current_month(cat_totals: DataFrame) -> DataFrame:
    top = top_per_group(cat_totals.filter(F.col("month_count") > 0), ACCOUNT,
                        [F.col("month_spend").desc_nulls_last(), F.col("category_name").asc()])
    return top.select(*ACCOUNT, F.col("category_name").alias("top_category_current_month"),
                      F.col("month_spend").alias("top_category_current_month_spend"))


def account_renames(raw: DataFrame) -> DataFrame:
    """Accounts carrying two or more distinct non-null names, with their row count."""
    return (raw.filter(F.col("account_id").isNotNull())
            .groupBy("budget_id", "account_id").agg(
                F.array_sort(F.collect_set("account_name")).alias("account_names"),
                F.count(F.lit(1)).alias("n_rows"))
            .filter(F.size("account_names") >= 2))


def account_balance_history(settled: DataFrame) -> DataFrame:
    """Daily net amount and running balance per account over the settled ledger rows.

    Amounts are summed in the ledger's thousandths, so balances equal the account's
    statement even where single amounts aren't whole cents.

    Rows are netted per (budget, account_id, day) first, a partial aggregation;
    the running sum then walks one row per day, so a window holds at most one row
    per calendar day of an account. Undated rows belong to no day.
    """
    days = (settled.filter(F.col("date").isNotNull())
            .groupBy("budget_id", "account_id", "date")
            .agg(F.sum("amount").alias("thousandths"), F.count(F.lit(1)).alias("transaction_count")))
    running = Window.partitionBy("budget_id", "account_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.select("budget_id", "account_id", "date",
                       money.exact(F.col("thousandths")).alias("day_amount"), "transaction_count",
                       money.exact(F.sum("thousandths").over(running)).alias("balance"))


CARD_USAGE_COLUMNS = [
    "budget_id", "account_id", "account_name", "total_lifetime_spend",
    "total_lifetime_transaction_count", "last_used_date", "first_used_date",
    "days_since_last_use", "top_payee_name", "top_payee_spend", "top_payee_by_count_name",
    "top_payee_by_count_transactions", "last_transaction_payee_name",
    "last_transaction_amount", "last_transaction_date", "current_month_spend",
    "current_month_transaction_count", "top_category_all_time",
    "top_category_all_time_spend", "top_category_current_month",
    "top_category_current_month_spend",
]


def _latest_key() -> Column:
    """Orders rows latest first (NULL dates last), ties by id: smallest key wins."""
    days = F.unix_date(F.col("date"))
    return F.struct(F.coalesce(-days, F.lit(2**31 - 1)).alias("d"), F.col("id").alias("i"))


def usage_summary(usage: DataFrame, as_of) -> DataFrame:
    """Usage rows pre-aggregated to (account, payee, category)."""
    this_month = in_month(as_of)
    # The ordering key leads the struct, so the smallest struct is the latest row.
    latest = F.struct(_latest_key().alias("k"), F.col("payee_name"), F.col("amount_spent"),
                      F.col("date"))
    return usage.groupBy(*ACCOUNT, "payee_name", "category_name").agg(
        money.money_sum(F.col("amount_spent")).alias("s"),
        F.count(F.lit(1)).alias("c"),
        money.money_sum(F.when(this_month, F.col("amount_spent"))).alias("ms"),
        F.count(F.when(this_month, F.lit(1))).alias("mc"),
        F.max("date").alias("last"), F.min("date").alias("first"),
        F.min(latest).alias("lt"))


def card_usage(tx: DataFrame, as_of) -> DataFrame:
    """One row per account group of the lifetime figures with its top and last values.

    Groups with a NULL account_id or account_name keep their lifetime figures,
    match none of the per-account tables, and report 0 for the current month.
    """
    spark = tx.sparkSession
    path = f"{run_dir(spark, 'account-usage')}/summary"
    usage_summary(usage_rows(tx), as_of).write.parquet(path)
    summary = spark.read.parquet(path)
    figures = summary.groupBy(*ACCOUNT).agg(
        money.money_sum(F.col("s")).alias("total_lifetime_spend"),
        F.sum("c").alias("total_lifetime_transaction_count"),
        F.max("last").alias("last_used_date"), F.min("first").alias("first_used_date"),
        money.money_sum(F.col("ms")).alias("current_month_spend"),
        F.sum("mc").alias("current_month_transaction_count"),
        F.min("lt").alias("lt"),
    ).withColumn("days_since_last_use",
                 F.datediff(F.lit(as_date(as_of)), F.col("last_used_date")))
    latest = figures.select(*ACCOUNT,
                            F.col("lt.payee_name").alias("last_transaction_payee_name"),
                            F.col("lt.amount_spent").alias("last_transaction_amount"),
                            F.col("lt.date").alias("last_transaction_date"))
    payees = (summary.filter(F.col("payee_name").isNotNull())
              .groupBy(*ACCOUNT, "payee_name")
              .agg(money.money_sum(F.col("s")).alias("total_spend"),
                   F.sum("c").alias("transaction_count")))
    cats = (summary.filter(F.col("category_name").isNotNull())
            .groupBy(*ACCOUNT, "category_name")
            .agg(money.money_sum(F.col("s")).alias("total_spend"),
                 money.money_sum(F.col("ms")).alias("month_spend"),
                 F.sum("mc").alias("month_count")))
    keyed = F.col("account_id").isNotNull() & F.col("account_name").isNotNull()
    out = figures
    for part in (top_payee_by_spend(payees), top_payee_by_count(payees), latest,
                 top_category_all_time(cats), top_category_current_month(cats)):
        out = out.join(part, ACCOUNT, "left")
    # Figures were fused into one pass; an unkeyed group reports 0 for the month.
    month_spend = F.coalesce(F.col("current_month_spend"), F.lit(0).cast(money.MODEL_SUM))
    return (out
            .withColumn("current_month_spend",
                        F.when(keyed, month_spend).otherwise(F.lit(0).cast(money.MODEL_SUM)))
            .withColumn("current_month_transaction_count",
                        F.when(keyed, F.col("current_month_transaction_count"))
                        .otherwise(F.lit(0).cast("bigint")))
            .select(*CARD_USAGE_COLUMNS))
