"""Transfer legs and their partners.

A transfer between two accounts is stored as two rows that point at each other
through ``transfer_transaction_id``. Matching each leg with its partner shows
missing partners (one side deleted or never synced) and legs whose amounts do
not cancel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _live(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("deleted").isNull() | ~F.col("deleted"))


def transfer_pairs(raw: DataFrame) -> DataFrame:
    """Every live row with a transfer partner id, beside the partner row of its budget.

    One equi-join of the legs with the live rows keyed by id; a leg whose
    partner is missing keeps NULL partner columns and ``partner_found`` false.
    """
    legs = _live(raw).filter(F.col("transfer_transaction_id").isNotNull())
    partners = _live(raw).select(
        F.col("budget_id").alias("p_budget_id"), F.col("id").alias("partner_id"),
        F.col("date").alias("partner_date"), F.col("amount").alias("partner_amount"),
        F.col("account_name").alias("partner_account_name"))
    joined = legs.join(
        partners,
        (legs["transfer_transaction_id"] == partners["partner_id"])
        & (legs["budget_id"] == partners["p_budget_id"]),
        "left")
    found = F.col("partner_id").isNotNull()
    return joined.select(
        "budget_id", "id", "date", "amount", "account_name", "transfer_transaction_id",
        found.alias("partner_found"), "partner_id", "partner_date", "partner_amount",
        "partner_account_name",
        F.when(found, F.coalesce(F.col("amount") + F.col("partner_amount") == 0, F.lit(False)))
        .alias("amounts_cancel"))
