"""Payees that charge on a regular cadence, for subscription tracking."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import as_date

LEAST_CHARGES = 3


class Cadence(NamedTuple):
    name: str
    least_days: int
    most_days: int
    months: int


CADENCES = [Cadence("monthly", 25, 35, 1), Cadence("yearly", 350, 380, 12)]


def merchant_recurrence(spend: DataFrame, as_of) -> DataFrame:
    """Payees with at least three charges, most of whose gaps fit a cadence, and the next date.

    Rows of one day are one charge. The series is ordered after this aggregation, so a payee
    has one row per calendar day at most, however many rows it has.
    """
    payee = ["budget_id", "payee_name"]
    charges = (spend.filter((F.col("amount_spent") > 0) & (F.col("payee_name") != "")
                            & (F.col("date") <= F.lit(as_date(as_of))))
               .groupBy(*payee, "date").agg(money.money_sum(F.col("amount_spent")).alias("charged")))
    before = F.lag("date").over(Window.partitionBy(*payee).orderBy("date"))
    gaps = charges.withColumn("gap", F.datediff("date", before))
    series = gaps.groupBy(*payee).agg(
        F.count(F.lit(1)).alias("n_charges"), F.max("date").alias("last_charge_date"),
        F.max_by("charged", "date").alias("last_amount"),
        *[F.count(F.when(F.col("gap").between(c.least_days, c.most_days), 1)).alias(c.name) for c in CADENCES])
    fits = [2 * F.col(c.name) > F.col("n_charges") - 1 for c in CADENCES]
    cadence, following = F.lit(None).cast("string"), F.lit(None).cast("date")
    for c, fit in zip(CADENCES, fits, strict=True):
        cadence = F.when(fit, F.lit(c.name)).otherwise(cadence)
        # A day that the later month doesn't have becomes its last day.
        following = F.when(fit, F.add_months("last_charge_date", c.months)).otherwise(following)
    return (series.filter(F.col("n_charges") >= LEAST_CHARGES)
            .select(*payee, cadence.alias("cadence"), "n_charges", "last_charge_date", "last_amount",
                    following.alias("expected_next_date"))
            .filter(F.col("cadence").isNotNull()))
