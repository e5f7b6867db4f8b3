"""The ledger over time: every state of a transaction, and how loads moved the weekly totals.

States come from the stored ledger row and from the landed records. A load is one fetch time; the
records of one id in a load are reduced to the last of them before anything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import instant
from ledgerline.operators.ingest import json_value
from ledgerline.schema import LEDGER_COLUMNS, TRANSACTION_FIELDS

FIELDS = ["budget_id", *TRANSACTION_FIELDS[1:]]


def transaction_states(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """All states of every id in the ledger's columns, with ``loaded`` (NULL for the ledger row).

    ``records`` are applicable records with their payload_id, fetched_at and position.
    """
    row = F.struct(*[F.col(c) for c in LEDGER_COLUMNS if c != "id"])
    landed = (records.groupBy("id", F.col("fetched_at").alias("loaded"))
              .agg(F.max_by(row, F.struct("payload_id", "position")).alias("__row"))
              .select("id", "__row.*", "loaded"))
    return ledger.select(*LEDGER_COLUMNS, F.lit(None).cast("timestamp").alias("loaded")).unionByName(landed)


def _comparable(field: str) -> Column:
    """A value that is equal for equal fields: split lines count as JSON where they are JSON."""
    if field != "subtransactions":
        return F.col(field)
    value = json_value(F.col(field))
    return F.struct(value.alias("json"), F.when(value.isNull(), F.col(field)).alias("text")).alias(field)


def version_history(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Every distinct state of each transaction with its period of validity, numbered from 1.

    The ledger row comes first, valid from its load time; a landed state is valid from its
    fetch. A state equal to the one before it adds no version. ``valid_to`` is NULL for the
    current version.
    """
    in_order = Window.partitionBy("id").orderBy(F.col("loaded").asc_nulls_first())
    state = F.struct(*[_comparable(f) for f in FIELDS])
    marked = (transaction_states(ledger, records).withColumn("__state", state)
              .withColumn("__first", F.row_number().over(in_order) == 1)
              .withColumn("__same", F.lag("__state").over(in_order).eqNullSafe(F.col("__state"))))
    versions = marked.filter(F.col("__first") | ~F.col("__same")).withColumn(
        "valid_from", F.coalesce("loaded", "load_timestamp"))
    return versions.select(
        "id", F.row_number().over(in_order).alias("version"), "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), *FIELDS)


def as_it_stood(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each transaction that was valid at a moment."""
    at = instant(moment)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def signed_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """What takes old row versions out of sums of ``amount_spent`` and puts new ones in, summed by ``keys``.

    ``rows`` and ``amounts`` count the rows and those with an amount, so that a group without rows, or a sum
    over nothing, can be told from a sum of zero.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        spent = F.col("amount_spent")
        return df.select(*keys, F.lit(sign).cast("long").alias("rows"),
                         F.when(spent.isNotNull(), F.lit(sign)).otherwise(0).cast("long").alias("amounts"),
                         (F.coalesce(spent, F.lit(0)) * sign).cast(money.MODEL_SUM).alias("amount"))

    return signed(before, -1).unionByName(signed(after, 1)).groupBy(*keys).agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in (("rows", "long"), ("amounts", "long"), ("amount", money.MODEL_SUM))])


def weekly_spend_revisions(spend_states: DataFrame) -> DataFrame:
    """How each load changed the weekly spend reported before it.

    ``spend_states`` has a row for every state of every id: ``id``, ``loaded``, ``budget_id``,
    ``first_day_of_week`` and ``amount_spent``, the last two NULL where the state isn't dated spending. The
    ledger's own states, loaded before all others, make the first totals. A state takes the one before it out of its week and
    enters its own, and running sums over the loads give the totals before and after each.
    """
    in_order = Window.partitionBy("id").orderBy(F.col("loaded").asc_nulls_first())
    place = ["budget_id", "first_day_of_week", "amount_spent"]
    states = spend_states.select("id", "loaded", *place, F.lag(F.struct(*place)).over(in_order).alias("before"))
    keys = ["loaded", "budget_id", "first_day_of_week"]
    per_load = signed_changes(states.select("loaded", "before.*"), states, keys).filter(
        F.col("first_day_of_week").isNotNull())
    weeks = Window.partitionBy(*keys[1:]).orderBy(F.col("loaded").asc_nulls_first())

    def total(last: int) -> Column:
        so_far = weeks.rowsBetween(Window.unboundedPreceding, last)
        return F.when(F.sum("amounts").over(so_far) > 0, F.sum("amount").over(so_far)).cast(money.MODEL_SUM)

    return (per_load.select(*keys, total(-1).alias("spend_before"), total(0).alias("spend_after"))
            .filter(F.col("loaded").isNotNull() & ~F.col("spend_before").eqNullSafe(F.col("spend_after")))
            .select(F.col("loaded").alias("fetched_at"), *keys[1:], "spend_before", "spend_after"))


def latest_weekly_totals(spend_states: DataFrame) -> DataFrame:
    """The weekly totals after the last load, from the same states."""
    state = F.struct("budget_id", "first_day_of_week", "amount_spent")
    # A ledger row has no load time and counts as older than every load.
    order = F.coalesce(F.unix_micros("loaded"), F.lit(-(2**63)))
    return (spend_states.groupBy("id").agg(F.max_by(state, order).alias("last")).select("last.*")
            .filter(F.col("first_day_of_week").isNotNull()).groupBy("budget_id", "first_day_of_week")
            .agg(money.money_sum(F.col("amount_spent")).alias("total_spend")))
