"""Payload parsing, quarantine and upsert against a plain-Python version of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.schema import LEDGER, PAYLOADS
from ledgerline.sources import envelopes
from tests import brute
from tests.conftest import data_root

LOADED_AT = dt.datetime(2025, 7, 1, 2, 0, tzinfo=dt.timezone.utc)
FOLDERS = ["sf0.001", "odd"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def spark_records(spark, data_dir):
    payloads = spark.read.parquet(f"{data_dir}/api_payloads.parquet")
    return envelopes.conform_raw(envelopes.read_envelopes(payloads), LOADED_AT)


@pytest.mark.parametrize("name", FOLDERS)
def test_envelopes_round_trip(spark, name):
    d = folder(name)
    expected = {(r["payload_id"], r["position"]): r for r in brute.records(d)}
    got = {(r["payload_id"], r["position"]): r for r in spark_records(spark, d).collect()}
    assert set(got) == set(expected)
    for key, r in expected.items():
        g = got[key]
        for f in ["id", "amount", "memo", "payee_name", "deleted", "approved", "category_name"]:
            assert g[f] == r[f], (key, f)
        assert g["date"] == r["date"], key
        assert brute.same("subtransactions", g["subtransactions"], r["subtransactions"]), key
        assert g["load_timestamp"].replace(tzinfo=dt.timezone.utc) == LOADED_AT


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_reasons(spark, name):
    d = folder(name)
    expected = set()
    for p in brute.distinct_payloads(brute.read(d, "api_payloads")):
        txs = brute.transactions_of(p["body"])
        if txs is None:
            expected.add((p["payload_id"], None, "invalid_body"))
            continue
        for pos, t in enumerate(txs):
            if t.get("id") is None:
                expected.add((p["payload_id"], pos, "null_id"))
            elif brute.parse_date(t.get("date")) is None:
                expected.add((p["payload_id"], pos, "bad_date"))
    payloads = spark.read.parquet(f"{d}/api_payloads.parquet")
    got = {(r["payload_id"], r["position"], r["reason"])
           for r in envelopes.quarantine(payloads).collect()}
    assert got == expected


def _payload(spark, rows):
    return spark.createDataFrame(rows, PAYLOADS)


def test_bad_bodies_and_dates(spark):
    # Made-up bodies: truncated JSON, no array, a NULL id, impossible and odd dates.
    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    good = json.dumps({"data": {"transactions": [
        {"id": None, "date": "2025-06-01"}, {"id": "x", "date": "2025-02-30"},
        {"id": "y", "date": "06/01/2025"}, {"id": "z"}, {"id": "ok", "date": "2025-06-01"}]}})
    payloads = _payload(spark, [(1, "b", t0, '{"data": {"transac'), (2, "b", t0, '{"data": {}}'),
                                (3, "b", t0, good), (3, "b", t0, good)])
    got = sorted((r["payload_id"], r["position"], r["reason"])
                 for r in envelopes.quarantine(payloads).collect())
    assert got == [(1, None, "invalid_body"), (2, None, "invalid_body"), (3, 0, "null_id"),
                   (3, 1, "bad_date"), (3, 2, "bad_date"), (3, 3, "bad_date")]
    ok = envelopes.applicable(envelopes.conform_raw(envelopes.read_envelopes(payloads), t0))
    assert [r["id"] for r in ok.collect()] == ["ok"]
    assert ok.filter(F.col("date") == dt.date(2025, 6, 1)).count() == 1
