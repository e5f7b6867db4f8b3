"""Split transactions: one ledger row whose amount is divided over several categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<category_name:string,amount:bigint,deleted:boolean>"


def parts(subtransactions: Column) -> Column:
    """The elements of a JSON array of parts; NULL for NULL, other JSON and unreadable text.

    The text is read as the first of two arrays, so that nothing may follow it.
    """
    both = F.from_json(F.concat(F.lit("["), subtransactions, F.lit(",[]]")), f"array<array<{PART}>>")
    return F.when(F.size(both) == 2, F.get(both, F.lit(0)))


def is_split(subtransactions: Column) -> Column:
    """Whether the text is a JSON array with elements, whatever they are."""
    both = F.from_json(F.concat(F.lit("["), subtransactions, F.lit(",[]]")), "array<array<string>>")
    return F.coalesce((F.size(both) == 2) & (F.size(F.get(both, F.lit(0))) > 0), F.lit(False))


def category_lines(rows: DataFrame) -> DataFrame:
    """One line per part of a split row, under the part's own category; one line for every other row.

    Deleted parts don't count. ``line_no`` is the part's 1-based place in the whole array, or 0
    for a row taken whole. A row is only divided if its parts add up to its amount exactly;
    otherwise it stays whole and is marked ``unbalanced``. So each row's lines always sum to it.
    """
    numbered = F.transform(F.col("__parts"), lambda part, at: F.struct(
        (at + 1).cast("int").alias("line_no"), part["category_name"].alias("category_name"),
        part["amount"].alias("amount"), F.coalesce(part["deleted"], F.lit(False)).alias("deleted")))
    live = F.filter(numbered, lambda part: ~part["deleted"])
    total = F.aggregate("__live", F.lit(0).cast("decimal(38,0)"),
                        lambda so_far, part: (so_far + part["amount"]).cast("decimal(38,0)"))
    has_parts = F.coalesce(F.size("__live") > 0, F.lit(False))
    adds_up = F.coalesce(total == F.col("amount"), F.lit(False))
    whole = F.array(F.struct(F.lit(0).alias("line_no"), F.col("category_name"), F.col("amount")))
    divided = F.transform("__live", lambda part: F.struct(part["line_no"], part["category_name"], part["amount"]))
    return (rows.select("id", "budget_id", "date", "category_name", "amount",
                        parts(F.col("subtransactions")).alias("__parts"))
            .withColumn("__live", live)
            .select("id", "budget_id", "date", (has_parts & ~adds_up).alias("unbalanced"),
                    F.explode(F.when(has_parts & adds_up, divided).otherwise(whole)).alias("line"))
            .select("id", "line.line_no", "budget_id", "date", "line.category_name", "line.amount", "unbalanced"))
