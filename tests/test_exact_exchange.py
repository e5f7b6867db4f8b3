"""Text and rows survive the CSV export, payload bodies are read strictly, and the scan
gets date bounds. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerline.operators import accounts
from ledgerline.plans import queries
from ledgerline.schema import LEDGER_COLUMNS
from ledgerline.sources import csv_export, envelopes
from ledgerline.streaming.ledger_stream import run_payload_stream, stored_quarantine
from tests.test_plans import plan_text

VALID = json.dumps({"data": {"transactions": [{"id": "t1", "date": "2025-06-01", "amount": 5}], "server_knowledge": 1}})
BODIES = [VALID, VALID + " more", VALID.replace('"', "'"), VALID + VALID, VALID + "," + VALID, VALID[:-3], ""]


def payloads(spark):
    now = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(k, "b", now, body) for k, body in enumerate(BODIES)],
                                 "payload_id long, budget_id string, fetched_at timestamp, body string")


def test_only_one_valid_document_is_a_body(spark):
    rejected = envelopes.quarantine(payloads(spark)).collect()
    assert {r["payload_id"]: r["reason"] for r in rejected} == dict.fromkeys(range(1, len(BODIES)), "invalid_body")


def test_the_stream_keeps_what_it_rejects(spark):
    work = tempfile.mkdtemp(prefix="quarantine-")
    landed = payloads(spark)
    landed.unionByName(landed).repartition(5).write.parquet(os.path.join(work, "landing"))
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "landing"))
    run_payload_stream(spark, stream, f"{work}/ledger", f"{work}/checkpoint")
    kept = {tuple(r) for r in stored_quarantine(spark, f"{work}/ledger").collect()}
    assert kept == {tuple(r) for r in envelopes.quarantine(landed).collect()}


@pytest.mark.parametrize("budget", ["team:home", "a=b", "50% off", "plain", None])
def test_csv_keeps_outer_blanks_and_any_budget(spark, budget):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-export-"), "daily")
    schema = ", ".join(f"{c} string" for c in LEDGER_COLUMNS)
    row = {c: None for c in LEDGER_COLUMNS} | {"id": "1", "budget_id": budget, "date": "2025-06-30", "payee_name": " Shop "}
    state = spark.createDataFrame([tuple(row[c] for c in LEDGER_COLUMNS)], schema).selectExpr(
        *[f"cast({c} as date) {c}" if c == "date" else c for c in LEDGER_COLUMNS])
    for _ in range(2):
        csv_export.export_daily_csv(spark, state, path, "2025-06-30", 14)
        found = csv_export.read_daily_csv(spark, path).collect()
        assert [(r["budget_id"], r["payee_name"]) for r in found] == [(budget, " Shop ")]


def test_balances_add_up_in_thousandths(spark):
    rows = [("b", "a", dt.date(2025, 1, d), 1004) for d in (1, 1, 2, 3)]
    frame = spark.createDataFrame(rows, "budget_id string, account_id string, date date, amount long")
    balances = [r["balance"] for r in accounts.account_balance_history(frame).orderBy("date").collect()]
    assert balances == [Decimal("2.008"), Decimal("3.012"), Decimal("4.016")]


@pytest.mark.parametrize("name", ["account_current_month", "top_category_current_month", "select_categories",
                                  "purchase_gaps", "transaction_frequency", "average_gap", "next_projected_date"])
def test_date_bounds_reach_the_scan(spark, small_dir, name):
    assert "GreaterThanOrEqual(date," in plan_text(getattr(queries, name)(spark, small_dir))
