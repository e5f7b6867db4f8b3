"""A ledger and its transactions model stored by month, and loads that rewrite only what they touch."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import money
from ledgerline.functions.rules import Rules
from ledgerline.operators import ingest, models
from ledgerline.plans.jobs import write_table
from ledgerline.plans.ledger_models import transactions
from ledgerline.session import run_dir
from ledgerline.schema import LEDGER_COLUMNS
from ledgerline.sources import envelopes
from ledgerline.sources.month_table import (MONTH, in_months, read_months, replace_rows, rewrite_months,
                                            store_by_month)

PLACE = ["budget_id", MONTH]


class MonthlyLedger(NamedTuple):
    """Where a ledger and its transactions model are stored, and their schemas."""

    ledger_path: str
    model_path: str
    ledger_schema: T.StructType
    model_schema: T.StructType

    def ledger(self, spark: SparkSession) -> DataFrame:
        return read_months(spark, self.ledger_path, self.ledger_schema).select(*LEDGER_COLUMNS)

    def model(self, spark: SparkSession) -> DataFrame:
        return read_months(spark, self.model_path, self.model_schema)


def store_monthly(raw: DataFrame, rules: Rules, root: str) -> MonthlyLedger:
    """Store a ledger by month under ``root``, and the transactions model of the stored ledger."""
    ledger, model = f"{root}/ledger", f"{root}/transactions"
    schema = store_by_month(raw.select(*LEDGER_COLUMNS), ledger)
    stored = read_months(raw.sparkSession, ledger, schema)
    return MonthlyLedger(ledger, model, schema, store_by_month(transactions(stored, rules), model, in_place=True))


def monthly_figures(model: DataFrame, suffix: str) -> DataFrame:
    """Spend and income per budget and month, as in the monthly reports, in one aggregation."""
    return model.groupBy(*PLACE).agg(
        money.money_sum(F.when(models.is_spend(), F.col("amount_spent"))).alias(f"spend_{suffix}"),
        money.money_sum(F.when(models.is_income(), F.col("amount"))).alias(f"income_{suffix}"))


def refresh_touched_months(spark: SparkSession, stored: MonthlyLedger, payloads: DataFrame, rules: Rules,
                           loaded_at: dt.datetime) -> DataFrame:
    """Apply every record of the payloads in place, and report how the monthly figures moved.

    An id is touched if the load upserts it, changed or not. Only months that hold a touched
    row before or after the load are rewritten; those of the model are made from the ledger's.
    The report has a row for each budget and month with a touched row of the model; figures are
    NULL where the monthly report has no row.
    """
    work = run_dir(spark, "monthly-refresh")
    # Payloads that landed twice stay in: a copy can't change which record is the last.
    records = envelopes.applicable(envelopes.conform_raw(
        envelopes.envelope_records(envelopes.parse_items(payloads)), loaded_at))
    write_table(ingest.latest_records(records).select(*LEDGER_COLUMNS), f"{work}/upserts")
    upserts = spark.read.parquet(f"{work}/upserts")

    model = stored.model(spark)
    write_table(model.select("id", *PLACE).join(upserts.select("id"), "id", "left_semi").select(*PLACE)
                .unionByName(transactions(upserts, rules).select(*PLACE)).distinct(), f"{work}/places")
    places = spark.read.parquet(f"{work}/places")
    months = [r[MONTH] for r in places.select(MONTH).distinct().collect()]
    places = places.filter(F.col(MONTH).isNotNull())
    write_table(monthly_figures(model.filter(in_months(months)), "before"), f"{work}/before")

    replace_rows(spark, stored.ledger_path, stored.ledger_schema, upserts, upserts)
    ledger = read_months(spark, stored.ledger_path, stored.ledger_schema).filter(in_months(months))
    rewrite_months(spark, stored.model_path, stored.model_schema, months, transactions(ledger, rules))

    after = monthly_figures(stored.model(spark).filter(in_months(months)), "after")
    return (places.join(spark.read.parquet(f"{work}/before"), PLACE, "left").join(after, PLACE, "left")
            .select(*PLACE, "spend_before", "spend_after", "income_before", "income_after"))
