"""The staging model: settled ledger rows with cleaned payee names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import Rules, first_replacement
from ledgerline.schema import LEDGER_COLUMNS

SETTLED = ["cleared", "reconciled"]


def plain_apostrophes(payee: Column) -> Column:
    """U+2018 and U+2019 become an ASCII apostrophe; nothing else changes.

    Two byte-level replacements: several times cheaper per row than ``translate``.
    """
    apostrophe = F.lit("'")
    return F.replace(F.replace(payee, F.lit("\u2018"), apostrophe), F.lit("\u2019"), apostrophe)


def corrected_payee(payee: Column, rules: Rules) -> Column:
    """Apostrophes normalised, then the first matching correction rule applied."""
    return first_replacement(plain_apostrophes(payee), rules.payee_corrections)


def normalize_apostrophes(df: DataFrame) -> DataFrame:
    return df.withColumn("payee_name", plain_apostrophes(F.col("payee_name")))


def correct_payees(df: DataFrame, rules: Rules) -> DataFrame:
    """Rewrites payee_name with the first matching rule, after apostrophe normalisation."""
    return df.withColumn("payee_name", corrected_payee(F.col("payee_name"), rules))


def is_settled(df: DataFrame) -> Column:
    not_deleted = F.col("deleted").isNull() | ~F.col("deleted")
    return not_deleted & F.col("cleared").isin(*SETTLED)


def keep_settled(df: DataFrame) -> DataFrame:
    """Rows not deleted (false or NULL) whose cleared is exactly cleared or reconciled."""
    return df.filter(is_settled(df))


def stage(raw: DataFrame, rules: Rules) -> DataFrame:
    """Settled rows with normalised and corrected payees, in the ledger's 25 columns."""
    return correct_payees(keep_settled(raw), rules).select(*LEDGER_COLUMNS)
