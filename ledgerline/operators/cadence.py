"""Series models: utility bill changes, purchase frequency and next-purchase forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import add_fractional_days, as_date, calendar_age_months
from ledgerline.functions.rules import Rules, matches_any
from ledgerline.operators.sequence import lag_rows, previous_dates, with_positions

TRACKING_START = dt.date(2020, 1, 1)
FORECAST_YEARS = 4


def select_categories(tx: DataFrame, patterns: list[str],
                      since: dt.date | str | None = TRACKING_START) -> DataFrame:
    """Rows of tracked categories (any pattern matches), dated on or after ``since``."""
    keep = matches_any(F.col("category_name"), patterns)
    if since is not None:
        keep = keep & (F.col("date") >= F.lit(as_date(since)))
    return tx.filter(keep).select("id", "budget_id", "category_name", "date", "amount",
                                  "amount_spent")


def purchase_gaps(tracked: DataFrame) -> DataFrame:
    """Per budget and category, the previous purchase date and whole days since it."""
    with_last = previous_dates(tracked, ["budget_id", "category_name"])
    return with_last.withColumn("days_between",
                                F.datediff(F.col("date"), F.col("last_date")))


def transaction_frequency(tracked: DataFrame) -> DataFrame:
    """Gaps in days and in calendar months (whole months + leftover days / 30.4375)."""
    gaps = purchase_gaps(tracked)
    months = F.when(F.col("last_date").isNotNull(),
                    calendar_age_months(F.col("last_date"), F.col("date")))
    return gaps.select("id", "budget_id", "date", "last_date", "days_between",
                       months.alias("months_between"), "category_name", "amount",
                       "amount_spent")


def _forecast_cutoff(as_of) -> F.Column:
    return F.add_months(F.lit(as_date(as_of)), -12 * FORECAST_YEARS)


def average_gap(freq: DataFrame, as_of) -> DataFrame:
    """Mean days_between per category over rows dated within the last four years.

    Gaps were computed before this filter, so the oldest kept gap may reach back
    past the cutoff.
    """
    recent = freq.filter(F.col("date") >= _forecast_cutoff(as_of))
    return (recent.groupBy("budget_id", "category_name")
            .agg(F.avg(F.col("days_between").cast("double")).alias("avg_days_between")))


def next_projected_date(freq: DataFrame, as_of) -> DataFrame:
    """Each category's latest purchases (ties kept) with date plus the mean gap.

    The latest rows are a ``rank() == 1`` top-k, which Spark limits on the map
    side before the shuffle, and the mean gap a partial aggregation; the join
    combines two tables of a few rows per category.
    """
    recent = freq.filter(F.col("date") >= _forecast_cutoff(as_of))
    series = ["budget_id", "category_name"]
    latest = (recent.withColumn("rnk", F.rank().over(
        Window.partitionBy(*series).orderBy(F.col("date").desc())))
        .filter(F.col("rnk") == 1))
    gaps = average_gap(freq, as_of)
    projected = F.when(F.col("avg_days_between").isNotNull(),
                       add_fractional_days(F.col("date"), F.col("avg_days_between")))
    return latest.join(gaps, series).select(
        "id", "budget_id", "date", "last_date", "days_between", "months_between",
        "category_name", "amount", "amount_spent", "avg_days_between",
        projected.alias("next_projected_date"), F.col("rnk").cast("int").alias("rnk"))


def utility_rows(tx: DataFrame, rules: Rules) -> DataFrame:
    return tx.filter(matches_any(F.col("category_name"), rules.utility))


def utilities_changes(tx: DataFrame, rules: Rules) -> DataFrame:
    """Each utility bill beside the bill 1 and 12 rows earlier for the same payee.

    Lags count rows, not months, within (budget_id, payee_name) ordered by
    (date, id); a NULL payee is a series of its own. Changes are relative to the
    earlier amount, NULL when it is NULL or 0.
    """
    series = ["budget_id", "payee_name"]
    bills = utility_rows(tx, rules).select(
        "id", "budget_id", "date", "year", "first_day_of_month", "amount_spent",
        "payee_name", "category_name", "account_name")
    positioned = with_positions(bills, series)
    lagged = lag_rows(positioned, series, {"amount_spent": "previous_month_amount"}, 1)
    lagged = lag_rows(lagged, series, {"amount_spent": "previous_year_amount"}, 12)
    spent = F.col("amount_spent")
    return lagged.select(
        "id", "budget_id", "date", "year", "first_day_of_month", "amount_spent",
        "payee_name", "category_name", "account_name", "previous_month_amount",
        money.ratio(spent - F.col("previous_month_amount"),
                    F.col("previous_month_amount")).alias("mom_change"),
        "previous_year_amount",
        money.ratio(spent - F.col("previous_year_amount"),
                    F.col("previous_year_amount")).alias("yoy_change"),
    )
