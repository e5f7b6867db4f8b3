"""The transactions model: staged rows with calendar, money, type and tag columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import dates, money
from ledgerline.functions.rules import Rules, matches_any
from ledgerline.schema import CARRIED_COLUMNS

CHICAGO = "America/Chicago"
CARD_EMOJI = "\U0001F4B3"  # credit card emoji marks card-fee categories


def calendar_columns(date: Column) -> list[Column]:
    return [
        dates.month_start(date).alias("first_day_of_month"),
        dates.week_start(date).alias("first_day_of_week"),
        dates.year_month(date).alias("year_month"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        dates.weekday_name(date).alias("day_of_week"),
    ]


def add_calendar(df: DataFrame) -> DataFrame:
    return df.select("id", "budget_id", "date", *calendar_columns(F.col("date")))


def currency_columns(thousandths: Column) -> list[Column]:
    amount = money.cents(thousandths)
    return [amount.alias("amount"), money.negated(amount).alias("amount_spent")]


def to_currency(df: DataFrame) -> DataFrame:
    return df.select("id", "budget_id", *currency_columns(F.col("amount")))


def transaction_type(payee: Column) -> Column:
    """transfer / interest / non-transfer by case-insensitive substring; first wins."""
    lowered = F.lower(payee)
    return (F.when(lowered.startswith("transfer"), F.lit("transfer"))
            .when(lowered.contains("interest") | lowered.contains("sav increase int paid"),
                  F.lit("interest"))
            .otherwise(F.lit("non-transfer")))


def classify_type(df: DataFrame) -> DataFrame:
    return df.select("id", "budget_id", "payee_name",
                     transaction_type(F.col("payee_name")).alias("transaction_type"))


def tag_columns(category: Column, rules: Rules) -> list[Column]:
    return [
        F.when(matches_any(category, rules.recurring_fee), F.lit("recurring fees"))
        .otherwise(F.lit("other")).alias("fee_category"),
        F.when(matches_any(category, rules.subscription), F.lit("subscription"))
        .otherwise(F.lit("other")).alias("subscription_category"),
        F.when(F.coalesce(category.contains(CARD_EMOJI), F.lit(False)),
               F.lit("credit card fee"))
        .otherwise(F.lit("other")).alias("credit_card_fee_category"),
    ]


def tag_categories(df: DataFrame, rules: Rules) -> DataFrame:
    return df.select("id", "budget_id", "category_name",
                     *tag_columns(F.col("category_name"), rules))


def local_load_time(instant: Column) -> Column:
    return dates.wall_clock(instant, CHICAGO)


def localize_load_time(df: DataFrame) -> DataFrame:
    return df.select("id", "budget_id",
                     local_load_time(F.col("load_timestamp")).alias("load_timestamp_ct"))


def enrich(staged: DataFrame, rules: Rules) -> DataFrame:
    """One projection over the staged rows; row count and ids are unchanged.

    The model is observed (row count and net amount, readable from the query's
    observed metrics). The observation point is also a plan boundary: filters of
    downstream models stay above it instead of being rewritten in terms of the
    raw columns, which would copy the payee-rule chain into every predicate and
    evaluate it several times per row.
    """
    date = F.col("date")
    enriched = staged.select(
        "id", "budget_id", "date",
        *calendar_columns(date),
        *currency_columns(F.col("amount")),
        *CARRIED_COLUMNS,
        transaction_type(F.col("payee_name")).alias("transaction_type"),
        *tag_columns(F.col("category_name"), rules),
        local_load_time(F.col("load_timestamp")).alias("load_timestamp_ct"),
    )
    return enriched.observe(f"transactions_{uuid.uuid4().hex[:8]}",
                            F.count(F.lit(1)).alias("rows"),
                            F.sum("amount").alias("net_amount"))
