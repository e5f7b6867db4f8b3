"""Key checks: uniqueness and non-null keys of the stored models.

Each check is one aggregation over its table; the report unions the per-check
counts, so all checks of one table share a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The twelve declared checks: the models keyed by id and the monthly reports
# keyed by year_month (unique within a budget).
ROW_MODELS = ["transactions", "spend", "income"]
MONTHLY_MODELS = ["rpt_spend", "rpt_income", "rpt_savings"]


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-null key values that occur on more than one row, with their count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def key_checks(df: DataFrame, model: str, column: str,
               scope: list[str] | None = None) -> DataFrame:
    """Failure counts of ``not_null`` and ``unique`` on ``column`` (within ``scope``)."""
    keys = [*(scope or []), column]
    per_key = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")))
    counts = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("not_null"),
        F.count(F.when(F.col(column).isNotNull() & (F.col("__n") > 1), F.lit(1)))
        .cast("bigint").alias("unique"))
    return counts.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.explode(F.array(
            F.struct(F.lit("not_null").alias("check"), F.col("not_null").alias("failures")),
            F.struct(F.lit("unique").alias("check"), F.col("unique").alias("failures")),
        )).alias("c")).select("model", "column_name", "c.check", "c.failures")


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """The twelve checks: id on the row-level models, year_month on the monthly ones."""
    parts = [key_checks(models[m], m, "id") for m in ROW_MODELS]
    parts += [key_checks(models[m], m, "year_month", ["budget_id"]) for m in MONTHLY_MODELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
