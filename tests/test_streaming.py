"""Streaming jobs equal their batch meaning regardless of arrival order, splits and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline import schema
from ledgerline.functions.rules import Rules
from ledgerline.operators.chat import normalize_chat_events
from ledgerline.schema import TRANSACTION_FIELDS
from ledgerline.streaming.chat_stream import run_chat_stream
from ledgerline.streaming.batch_log import finished_batches, log_finished
from ledgerline.streaming.jobs import weekly_report
from ledgerline.streaming.ledger_stream import compact, current_ledger, run_payload_stream
from ledgerline.streaming.weekly_sums import latest_report, weekly_report_writer
from tests import brute
from tests.conftest import data_root


def _land(table: pa.Table, rows: list[int], landing: str, tag: str, per_file: int) -> None:
    for i in range(0, len(rows), per_file):
        part = table.take(rows[i:i + per_file])
        pq.write_table(part, os.path.join(landing, f"{tag}-{i:05d}.parquet"))


def _expected_stream_ledger(d: str) -> dict:
    base = brute.read(d, "ledger_txns")
    recs = []
    for r in brute.records(d):
        cutoff = r["fetched_at"].astimezone(dt.timezone.utc).date() - dt.timedelta(days=14)
        if r["date"] is not None and r["date"] >= cutoff:
            recs.append(r)
    return brute.upsert(base, recs)


def _run_ledger_stream(spark, d, seed, per_file, max_files):
    work = tempfile.mkdtemp(prefix="payload-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{d}/api_payloads.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    half = len(order) // 2
    initial = spark.read.parquet(f"{d}/ledger_txns.parquet")

    def run():
        stream = (spark.readStream.schema(schema.PAYLOADS)
                  .option("maxFilesPerTrigger", max_files).parquet(landing))
        run_payload_stream(spark, stream, f"{work}/ledger", f"{work}/checkpoint")

    _land(table, order[:half], landing, "first", per_file)
    run()
    # Restart from the checkpoint after more files land, one of them a repeat.
    _land(table, order[half:] + order[:3], landing, "second", per_file)
    run()
    current = current_ledger(spark, f"{work}/ledger", initial)
    compact(spark, f"{work}/ledger", initial, f"{work}/base")
    base = spark.read.parquet(f"{work}/base").select(*current.columns)
    assert base.exceptAll(current).count() == 0 and current.exceptAll(base).count() == 0
    return {r["id"]: r for r in current.collect()}


def test_payload_stream_is_order_and_restart_independent(spark):
    d = os.path.join(data_root(), "sf0.001")
    expected = _expected_stream_ledger(d)
    for seed, per_file, max_files in [(1, 7, 2), (2, 20, 1)]:
        got = _run_ledger_stream(spark, d, seed, per_file, max_files)
        assert set(got) == set(expected)
        for id_, row in expected.items():
            for f in TRANSACTION_FIELDS + ["budget_id"]:
                assert brute.same(f, got[id_][f], row[f]), (seed, id_, f)


def test_chat_stream_drops_redeliveries_across_restarts(spark):
    d = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="chat-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{d}/chat_events.parquet")
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)

    def run():
        events = (spark.readStream.schema(schema.CHAT_EVENTS)
                  .option("maxFilesPerTrigger", 3).parquet(landing))
        run_chat_stream(spark, events, f"{work}/out", f"{work}/checkpoint")

    _land(table, order[: len(order) // 2], landing, "a", 97)
    run()
    _land(table, order[len(order) // 3:], landing, "b", 131)
    run()
    got = spark.read.parquet(f"{work}/out")
    expected = normalize_chat_events(spark.read.parquet(f"{d}/chat_events.parquet"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_weekly_report_refresh_equals_batch_report(spark):
    d = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="weekly-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{d}/api_payloads.parquet")
    order = list(range(table.num_rows))
    random.Random(5).shuffle(order)
    initial = spark.read.parquet(f"{d}/ledger_txns.parquet")
    rules = Rules.from_table(spark.read.parquet(f"{d}/match_rules.parquet"))
    root, reports = f"{work}/ledger", f"{work}/report"

    def run():
        stream = (spark.readStream.schema(schema.PAYLOADS)
                  .option("maxFilesPerTrigger", 3).parquet(landing))
        run_payload_stream(spark, stream, root, f"{work}/checkpoint",
                           after_write=weekly_report_writer(spark, root, initial, rules, reports))

    _land(table, order[:40], landing, "first", 9)
    run()
    _land(table, order[40:], landing, "second", 9)
    run()
    maintained = latest_report(spark, reports)
    expected = weekly_report(current_ledger(spark, root, initial), rules)
    assert maintained.count() == expected.count()
    assert maintained.exceptAll(expected.select(*maintained.columns)).count() == 0


def _payload(spark, payload_id: int, fetched: str, week: str, amount: int, budget: str = "b1"):
    body = ('{"data": {"transactions": [{"id": "t1", "date": "%s", "amount": %d, "cleared": "cleared", '
            '"payee_name": "Shop", "category_name": "Food"}]}}' % (week, amount))
    return spark.createDataFrame([(payload_id, budget, dt.datetime.fromisoformat(fetched + "T12:00:00+00:00"), body)],
                                 schema.PAYLOADS)


def _streamed(spark, work: str, payload, after_write=None, root: str = "log") -> None:
    payload.write.mode("append").parquet(f"{work}/landing")
    run_payload_stream(spark, spark.readStream.schema(schema.PAYLOADS).parquet(f"{work}/landing"), f"{work}/{root}",
                       f"{work}/checkpoint", after_write=after_write)


def test_an_old_payload_changes_nothing_after_compaction(spark, tmp_path):
    work, empty = str(tmp_path), spark.createDataFrame([], schema.LEDGER)
    _streamed(spark, work, _payload(spark, 2, "2025-05-10", "2025-05-09", -2000))
    compact(spark, f"{work}/log", empty, f"{work}/base")
    base = spark.read.parquet(f"{work}/base")
    _streamed(spark, work, _payload(spark, 1, "2025-05-08", "2025-05-07", -1000), root="next")
    assert [r["amount"] for r in current_ledger(spark, f"{work}/next", base).collect()] == [-2000]
    compact(spark, f"{work}/next", base, f"{work}/base2")
    _streamed(spark, work, _payload(spark, 3, "2025-05-11", "2025-05-07", -3000), root="last")
    assert [r["amount"] for r in current_ledger(spark, f"{work}/last", spark.read.parquet(f"{work}/base2")).collect()] == [-3000]


def test_a_missing_batch_is_an_error_and_success_marks_are_not_needed(spark, tmp_path):
    work, empty = str(tmp_path), spark.createDataFrame([], schema.LEDGER)
    spark.sparkContext._jsc.hadoopConfiguration().set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        _streamed(spark, work, _payload(spark, 1, "2025-05-10", "2025-05-09", -1000))
    finally:
        spark.sparkContext._jsc.hadoopConfiguration().unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert current_ledger(spark, f"{work}/log", empty).count() == 1
    log_finished(spark, f"{work}/log", 2)
    with pytest.raises(FileNotFoundError, match="micro-batches"):
        finished_batches(spark, f"{work}/log")


def test_weekly_sums_follow_rows_between_weeks_and_budgets(spark, tmp_path):
    work, rules = str(tmp_path), Rules()
    row = {f.name: None for f in schema.LEDGER.fields} | {
        "id": "t1", "budget_id": "b1", "date": dt.date(2025, 5, 1), "amount": -500, "cleared": "cleared",
        "payee_name": "Shop", "category_name": "Food", "load_timestamp": dt.datetime(2025, 5, 1)}
    initial = spark.createDataFrame([tuple(row.values())], schema.LEDGER)
    writer = weekly_report_writer(spark, f"{work}/log", initial, rules, f"{work}/report")
    steps = [(2, "2025-05-10", "2025-05-09", -1000, "b1"), (3, "2025-05-12", "2025-05-11", -1000, "b2"),
             (1, "2025-05-09", "2025-05-08", -9000, "b1"), (4, "2025-05-20", "2025-05-19", 0, "b1")]
    for payload_id, fetched, day, amount, budget in steps:
        _streamed(spark, work, _payload(spark, payload_id, fetched, day, amount, budget), writer)
        expected = weekly_report(current_ledger(spark, f"{work}/log", initial), rules).collect()
        assert latest_report(spark, f"{work}/report").collect() == expected
        assert len(expected) == 1
