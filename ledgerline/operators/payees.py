"""Payee upkeep: spellings that belong together, and categories that payees suggest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import Rules
from ledgerline.operators.splits import is_split
from ledgerline.operators.staging import corrected_payee


def payee_name_variants(raw: DataFrame, rules: Rules) -> DataFrame:
    """Corrected names with two or more distinct raw spellings, and their row count.

    Spellings are compared exactly (case, blanks and quote characters matter).
    The distinct set per name is built by partial aggregation, so a payee on a
    third of all rows still ships one small set per task.
    """
    named = raw.filter(F.col("payee_name").isNotNull()).select(
        "budget_id", F.col("payee_name").alias("raw_name"),
        corrected_payee(F.col("payee_name"), rules).alias("payee_name"))
    return (named.groupBy("budget_id", "payee_name")
            .agg(F.array_sort(F.collect_set("raw_name")).alias("raw_names"),
                 F.count(F.lit(1)).alias("n_rows"))
            .filter(F.size("raw_names") >= 2))


CARD_READER = "sq *"


def name_core(name: Column) -> Column:
    """What different spellings of a merchant share: its letters and digits, without case.

    The prefix of a card reader and a number at the end (of a shop or a receipt) don't count.
    """
    lowered = F.lower(name)
    bare = F.when(lowered.startswith(CARD_READER), F.substr(lowered, F.lit(len(CARD_READER) + 1))).otherwise(lowered)
    return F.regexp_replace(F.regexp_replace(bare, r"(?U)[\s0-9]+$", ""), r"[^\p{L}0-9]", "")


def suggest_payee_rules(tx: DataFrame) -> DataFrame:
    """Payee spellings that share a core with a more frequent one, and that name to correct them to.

    Names are counted first, so the work after the first aggregation grows with the number
    of different names. A card reader's spelling leads only if there is no other.
    """
    names = (tx.filter(F.col("payee_name").isNotNull() & (F.col("transaction_type") != "transfer"))
             .groupBy("payee_name").agg(F.count(F.lit(1)).alias("n_rows"))
             .withColumn("core", name_core(F.col("payee_name"))).filter(F.col("core") != ""))
    order = F.struct(F.lower("payee_name").startswith(CARD_READER), -F.col("n_rows"), F.col("payee_name"))
    leaders = (names.groupBy("core").agg(F.min_by("payee_name", order).alias("suggested_name"),
                                         F.count(F.lit(1)).alias("spellings"))
               .filter(F.col("spellings") > 1))
    return (names.join(leaders, "core").filter(F.col("payee_name") != F.col("suggested_name"))
            .select("payee_name", "suggested_name", "n_rows"))


def suggest_missing_categories(tx: DataFrame) -> DataFrame:
    """For each uncategorised row, the category that most other rows of its payee carry.

    Split rows don't vote, because their own category says little. Votes are counted per payee
    before the join, so a payee on very many rows costs one row there.
    """
    rows = tx.filter(F.col("transaction_type") != "transfer")
    payee = ["budget_id", "payee_name"]
    votes = (rows.filter((F.col("category_name") != "") & ~is_split(F.col("subtransactions")))
             .groupBy(*payee, "category_name").agg(F.count(F.lit(1)).alias("n_votes")))
    elected = votes.groupBy(*payee).agg(
        F.min(F.struct((-F.col("n_votes")).alias("against"), "category_name")).alias("first"),
        F.sum("n_votes").alias("n_voters"))
    open_rows = rows.filter(F.col("category_name").isNull() & (F.col("payee_name") != ""))
    return open_rows.select("id", *payee).join(elected, payee, "left").select(
        "id", *payee, F.col("first.category_name").alias("suggested_category"),
        F.coalesce(-F.col("first.against"), F.lit(0)).alias("n_votes"),
        F.coalesce("n_voters", F.lit(0)).alias("n_voters"))
