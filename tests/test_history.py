"""Version history, weekly revisions and month-wise refresh against plain Python over the whole tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import history, reports
from ledgerline.plans import monthly_refresh, params, queries
from ledgerline.plans.ledger_models import transactions
from ledgerline.schema import TRANSACTION_FIELDS
from ledgerline.sources import month_table, tables
from tests import brute
from tests.conftest import data_root

FIELDS = ["budget_id", *TRANSACTION_FIELDS[1:]]
FOLDERS = ["sf0.001", "odd"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def comparable(row) -> tuple:
    values = {f: row[f] for f in FIELDS}
    try:
        values["subtransactions"] = json.dumps(json.loads(row["subtransactions"] or "null"), sort_keys=True)
    except ValueError:
        pass
    return tuple(values.values())


def states(data_dir: str) -> dict[str, list[tuple]]:
    """(valid from, fields) of every state of every id, in order."""
    out = {r["id"]: [(r["load_timestamp"], comparable(r))] for r in brute.read(data_dir, "ledger_txns")}
    landed = defaultdict(dict)
    for r in sorted((r for r in brute.records(data_dir) if r["id"] is not None and r["date"] is not None),
                    key=brute.order_key):
        landed[r["id"]][r["fetched_at"]] = comparable(r)
    for id_, by_time in landed.items():
        out.setdefault(id_, []).extend(sorted(by_time.items(), key=lambda item: item[0]))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_versions_match_plain_states(spark, name):
    expected = {}
    for id_, all_states in states(folder(name)).items():
        kept = [s for k, s in enumerate(all_states) if k == 0 or s[1] != all_states[k - 1][1]]
        for k, (start, fields) in enumerate(kept):
            expected[id_, k + 1] = (start, kept[k + 1][0] if k + 1 < len(kept) else None, fields)
    utc = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) for c in ("valid_from", "valid_to")]
    found = queries.ledger_version_history(spark, folder(name)).select("id", "version", *utc, *FIELDS).collect()
    assert len(found) == len(expected)
    for r in found:
        start, end, fields = expected[r["id"], r["version"]]
        shown = [t and t.strftime("%Y-%m-%d %H:%M:%S.%f") for t in (start, end)]
        assert ([r["valid_from"], r["valid_to"]], comparable(r)) == (shown, fields)


def test_the_last_versions_are_the_ledger_after_all_loads(spark, small_dir):
    versions = queries.ledger_version_history(spark, small_dir)
    last = {r["id"]: comparable(r) for r in versions.filter("valid_to is null").collect()}
    assert last == {id_: comparable(r) for id_, r in brute.upsert(
        brute.read(small_dir, "ledger_txns"), brute.records(small_dir)).items()}
    then = history.as_it_stood(versions, dt.datetime(2100, 1, 1))
    assert then.count() == len(last)


@pytest.mark.parametrize("name", FOLDERS)
def test_revisions_lead_from_the_first_totals_to_the_last(spark, name):
    """Replays the loads one by one and compares the totals after each with the revision log."""
    data_dir = folder(name)
    rules = tables.read_rules(spark, data_dir)
    ledger = tables.read_ledger(spark, data_dir)

    def totals(rows) -> dict:
        return {(r["budget_id"], r["first_day_of_week"]): r["total_spend"] for r in queries.reports.weekly_totals(
            queries.models.spend(transactions(rows, rules))).collect()}

    log = defaultdict(list)
    for r in queries.weekly_spend_revisions(spark, data_dir).orderBy("fetched_at").collect():
        log[r["fetched_at"]].append(r)
    versions = queries.ledger_version_history(spark, data_dir).withColumn("load_timestamp", F.col("valid_from"))
    versions = versions.persist()
    now = totals(ledger)
    times = sorted(log)
    for moment in times:
        for r in log[moment]:
            place = r["budget_id"], r["first_day_of_week"]
            assert now.get(place) == r["spend_before"] != r["spend_after"]
            now[place] = r["spend_after"]
        if moment in (times[len(times) // 2], times[-1]):
            at = F.lit(moment)
            then = versions.filter(((F.col("valid_from") <= at) | (F.col("version") == 1) & F.col("id").isin(
                [r["id"] for r in ledger.select("id").collect()])) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            assert {k: v for k, v in now.items() if v is not None} == {
                k: v for k, v in totals(then).items() if v is not None}
    versions.unpersist()


def files(root: str) -> dict[str, dict[str, float]]:
    out = defaultdict(dict)
    for path, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                out[os.path.basename(path)][name] = os.stat(os.path.join(path, name)).st_mtime_ns
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_only_touched_months_are_rewritten(spark, name, tmp_path):
    data_dir = folder(name)
    rules, raw = tables.read_rules(spark, data_dir), tables.read_ledger(spark, data_dir)
    payloads = tables.read_payloads(spark, data_dir)
    # Few transactions, so that most months are left alone.
    few = payloads.filter(F.col("payload_id") < 9)
    stored = monthly_refresh.store_monthly(raw, rules, str(tmp_path))
    before = files(stored.model_path)
    report = monthly_refresh.refresh_touched_months(spark, stored, few, rules, params.LOADED_AT)
    touched = {f"year_month={r['year_month']}" for r in report.collect()}
    after = files(stored.model_path)
    unchanged = {month for month in before if before[month] == after[month]}
    assert unchanged and unchanged >= set(before) - touched - {"year_month=__HIVE_DEFAULT_PARTITION__"}
    assert not unchanged & touched

    # The same with everything; then both tables equal a full build.
    monthly_refresh.refresh_touched_months(spark, stored, payloads, rules, params.LOADED_AT)
    ledger = queries.ingest_full_refresh(spark, data_dir)
    for found, expected in ((stored.ledger(spark), ledger), (stored.model(spark), transactions(ledger, rules))):
        expected = expected.select(*found.columns)
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_monthly_figures_are_those_of_the_reports(spark, small_dir):
    rules = tables.read_rules(spark, small_dir)
    found = queries.refresh_touched_months(spark, small_dir).collect()
    assert found
    for suffix, ledger in (("before", tables.read_ledger(spark, small_dir)),
                           ("after", queries.ingest_full_refresh(spark, small_dir))):
        tx = transactions(ledger, rules)
        for kind, rows in (("spend", reports.rpt_spend(queries.models.spend(tx))),
                           ("income", reports.rpt_income(queries.models.income(tx)))):
            monthly = {(r["budget_id"], r["year_month"]): r[f"total_{kind}"] for r in rows.collect()}
            for r in found:
                assert r[f"{kind}_{suffix}"] == monthly.get((r["budget_id"], r["year_month"]))


def test_months_are_rewritten_in_turns_when_many_ids_are_replaced(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(month_table, "MAX_REPLACED", 3)
    assert month_table.rewrites({"2025-01": 2, "2025-02": 1, None: 9, "2025-03": 1}) == [["2025-01", "2025-02"], ["2025-03"], [None]]
    rows = spark.range(60).selectExpr("string(id) id", "add_months(date'2025-01-03', int(id % 6)) date", "0 version")
    path = str(tmp_path / "t")
    schema = month_table.store_by_month(rows, path)
    moved = rows.filter("int(id) % 4 = 0").selectExpr("id", "add_months(date, 1) date", "1 version")
    month_table.replace_rows(spark, path, schema, moved, moved)
    found = month_table.read_months(spark, path, schema).select("id", "date", "version").collect()
    assert sorted(found) == sorted(rows.filter("int(id) % 4 > 0").union(moved).collect())


def test_stored_rows_are_not_shuffled_when_another_table_is_made_from_them(spark, tmp_path):
    rows = spark.range(500).selectExpr("string(id) id", "add_months(date'2025-01-03', int(id % 5)) date")
    schema = month_table.store_by_month(rows.repartition(4), str(tmp_path / "a"))
    month_table.store_by_month(month_table.read_months(spark, str(tmp_path / "a"), schema), str(tmp_path / "b"), in_place=True)
    assert [len(spark.read.parquet(str(tmp_path / t)).inputFiles()) for t in "ab"] == [5, 5]


def test_a_month_that_loses_all_rows_is_empty(spark, tmp_path):
    rows = spark.sql("select id, to_date(day) date from values ('a', '2025-01-05'), ('b', '2025-02-01'), ('c', null) t(id, day)")
    path = str(tmp_path / "t")
    schema = month_table.store_by_month(rows, path)
    moved = spark.sql("select id, to_date(day) date from values ('a', '2025-02-07'), ('c', '2025-03-01') t(id, day)")
    month_table.replace_rows(spark, path, schema, moved, moved)
    month_table.replace_rows(spark, path, schema, moved, moved)
    found = month_table.read_months(spark, path, schema).collect()
    assert sorted((r["id"], r["year_month"]) for r in found) == [("a", "2025-02"), ("b", "2025-02"), ("c", "2025-03")]
