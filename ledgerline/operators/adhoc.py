"""Ad-hoc spending queries over the raw ledger, as the chat bot asks them.

They read the ledger as stored, not the staged model: uncleared rows, transfers
and income count, and only deleted rows (deleted = true) drop. Amounts are
summed first and converted to currency units exactly, never rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import as_date
from ledgerline.functions.rules import contains_ci
from ledgerline.operators.ranking import top_per_group


def _not_deleted() -> Column:
    return F.col("deleted").isNull() | ~F.col("deleted")


def in_range(start, end) -> Column:
    return F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end))) & _not_deleted()


def _substring_filter(column: str, text: str | None) -> Column | None:
    if text is None or text == "":
        return None
    return contains_ci(F.col(column), text)


def filter_ledger(raw: DataFrame, start, end, category: str | None = None,
                  payee: str | None = None) -> DataFrame:
    """Rows in [start, end], not deleted, with optional case-insensitive substring filters.

    ``%`` and ``_`` in a filter act as wildcards; a backslash matches itself.
    A NULL field fails a non-empty filter.
    """
    cond = in_range(start, end)
    for column, text in (("category_name", category), ("payee_name", payee)):
        extra = _substring_filter(column, text)
        if extra is not None:
            cond = cond & F.coalesce(extra, F.lit(False))
    return raw.filter(cond)


def spending_by_category(raw: DataFrame, start, end,
                         category_filter: str | None = None) -> DataFrame:
    rows = filter_ledger(raw, start, end, category=category_filter)
    return (rows.groupBy("budget_id", "category_name")
            .agg(money.sum_outflow_dollars(F.col("amount")).alias("total_dollars"),
                 F.count(F.lit(1)).alias("transaction_count")))


def spending_by_payee(raw: DataFrame, start, end, payee_filter: str | None = None,
                      limit: int = 200) -> DataFrame:
    """Top ``limit`` payees per budget by outflow; ties by name in code-point order."""
    rows = filter_ledger(raw, start, end, payee=payee_filter).filter(
        F.col("payee_name").isNotNull() & (F.col("payee_name") != ""))
    totals = (rows.groupBy("budget_id", "payee_name")
              .agg(money.sum_outflow_dollars(F.col("amount")).alias("total_dollars"),
                   F.count(F.lit(1)).alias("transaction_count")))
    return top_per_group(totals, ["budget_id"],
                         [F.col("total_dollars").desc_nulls_last(),
                          F.col("payee_name").asc()], k=limit)


def total_spending(raw: DataFrame, start, end) -> DataFrame:
    """One row per budget in the ledger; a budget without rows in range gets (NULL, 0).

    A single conditional aggregation over the ledger: no join back to the budget list.
    """
    cond = in_range(start, end)
    return (raw.groupBy("budget_id")
            .agg(money.sum_outflow_dollars(F.when(cond, F.col("amount"))).alias("total_dollars"),
                 F.count(F.when(cond, F.lit(1))).alias("transaction_count")))


def date_range_available(raw: DataFrame) -> DataFrame:
    """Earliest and latest date per budget, deleted rows included."""
    return raw.groupBy("budget_id").agg(F.min("date").alias("min_date"),
                                        F.max("date").alias("max_date"))


def recent_transactions(raw: DataFrame, start, end, limit: int = 20,
                        category: str | None = None,
                        payee_filter: str | None = None) -> DataFrame:
    """The latest ``limit`` rows per budget, newest first, ties by id ascending."""
    rows = filter_ledger(raw, start, end, category=category, payee=payee_filter)
    top = top_per_group(rows, ["budget_id"],
                        [F.col("date").desc_nulls_last(), F.col("id").asc()], k=limit)
    return top.select("budget_id", "id", "date", "payee_name", "category_name",
                      money.outflow_dollars(F.col("amount")).alias("amount_dollars"), "memo")


def previous_week(as_of) -> tuple[dt.date, dt.date]:
    """The Monday-to-Sunday week before the week containing ``as_of``."""
    d = as_date(as_of)
    this_monday = d - dt.timedelta(days=d.weekday())
    start = this_monday - dt.timedelta(days=7)
    return start, start + dt.timedelta(days=6)


def weekly_digest(raw: DataFrame, as_of, limit: int = 200) -> DataFrame:
    """The previous week's total, per-category and top-payee spend for every budget."""
    start, end = previous_week(as_of)
    total = total_spending(raw, start, end).select(
        "budget_id", F.lit("total").alias("section"), F.lit(None).cast("string").alias("name"),
        "total_dollars", "transaction_count")
    by_category = spending_by_category(raw, start, end).select(
        "budget_id", F.lit("category").alias("section"), F.col("category_name").alias("name"),
        "total_dollars", "transaction_count")
    by_payee = spending_by_payee(raw, start, end, limit=limit).select(
        "budget_id", F.lit("payee").alias("section"), F.col("payee_name").alias("name"),
        "total_dollars", "transaction_count")
    return total.unionByName(by_category).unionByName(by_payee)
