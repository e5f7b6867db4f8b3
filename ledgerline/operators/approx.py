"""Sketch-based summaries of spending: distinct payees, heavy hitters, quantiles.

All three merge partial states on the map side (HyperLogLog++, per-payee counts,
Greenwald-Khanna quantile summaries), so their shuffle is proportional to the
number of groups, never to the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money

# Relative standard deviation of the distinct-count sketch (1%: within 5% in practice).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.05


def approx_distinct_payees_monthly(spend: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct exact payee names per budget and month of spend rows."""
    return (spend.filter(F.col("date").isNotNull()).groupBy("budget_id", "year_month")
            .agg(F.approx_count_distinct("payee_name", rsd).cast("double")
                 .alias("approx_distinct_payees")))


def approx_top_payees(spend: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Payees holding at least ``share`` of a budget's spend rows, with their row count.

    Counts are exact: one partial aggregation per (budget, payee) already ships
    only one row per payee per task, which is what a frequency sketch would ship.
    """
    counts = (spend.filter(F.col("payee_name").isNotNull())
              .groupBy("budget_id", "payee_name").agg(F.count(F.lit(1)).alias("c")))
    totals = counts.groupBy("budget_id").agg(F.sum("c").alias("n"))
    return (counts.join(totals, "budget_id")
            .filter(F.col("c") >= F.lit(share) * F.col("n"))
            .select("budget_id", "payee_name", F.col("c").cast("double").alias("approx_rows")))


def approx_spend_quantiles(spend: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of purchase size per budget and category."""
    purchases = spend.filter((F.col("amount_spent") > 0) & F.col("category_name").isNotNull())
    q = F.percentile_approx("amount_spent", [0.5, 0.9, 0.99], accuracy)
    return (purchases.groupBy("budget_id", "category_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("budget_id", "category_name", "n",
                    F.col("q")[0].cast(money.MODEL_MONEY).alias("p50"),
                    F.col("q")[1].cast(money.MODEL_MONEY).alias("p90"),
                    F.col("q")[2].cast(money.MODEL_MONEY).alias("p99")))
