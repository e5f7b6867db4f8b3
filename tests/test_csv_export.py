"""Daily CSV export: window days overwritten, emptied days cleared, older days kept."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from ledgerline.schema import LEDGER
from ledgerline.sources import csv_export


def _state(spark, rows):
    # Made-up transactions: (id, budget, date, memo).
    data = []
    for id_, budget, day, memo in rows:
        row = {f.name: None for f in LEDGER.fields}
        row.update(id=id_, budget_id=budget, date=dt.date.fromisoformat(day), amount=-1234,
                   cleared="cleared", deleted=False, payee_name="Shop", memo=memo)
        data.append(tuple(row[f.name] for f in LEDGER.fields))
    return spark.createDataFrame(data, LEDGER)


def _read(spark, path):
    return {r["id"]: r for r in csv_export.read_daily_csv(spark, path).collect()}


def test_export_overwrites_window_and_clears_empty_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-export-"), "daily")
    csv_export.export_daily_csv(spark, _state(spark, [("old", "b1", "2025-06-01", "early")]),
                                path, "2025-06-10", 14)
    first = [("r1", "b1", "2025-06-16", "multi\nline, \"quoted\""),
             ("r2", "b1", "2025-06-20", ""), ("r3", "b1", "2025-06-20", None),
             ("r4", "b2", "2025-06-30", "x"), ("out", "b1", "2025-06-10", "outside"),
             ("future", "b1", "2025-07-02", "later")]
    csv_export.export_daily_csv(spark, _state(spark, first), path, "2025-06-30", 14)
    rows = _read(spark, path)
    assert set(rows) == {"old", "r1", "r2", "r3", "r4"}
    assert rows["r1"]["memo"] == "multi\nline, \"quoted\""
    # An empty memo and a missing one both read back as NULL.
    assert rows["r2"]["memo"] is None and rows["r3"]["memo"] is None
    assert (rows["r4"]["year"], rows["r4"]["month"], rows["r4"]["day"]) == ("2025", "06", "30")
    assert rows["r4"]["amount"] == "-1234" and rows["r4"]["deleted"] == "false"

    second = [("r1", "b1", "2025-06-16", "again"), ("r4", "b2", "2025-06-30", "x")]
    csv_export.export_daily_csv(spark, _state(spark, second), path, "2025-06-30", 14)
    rows = _read(spark, path)
    assert set(rows) == {"old", "r1", "r4"}
    assert rows["r1"]["memo"] == "again"
    assert rows["old"]["memo"] == "early"

    files = glob.glob(f"{path}/budget_id=b1/year=2025/month=06/day=16/*.csv")
    with open(files[0], encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header == sorted(header) and "payee_name" in header


# Made-up memos that a careless CSV writer or reader would change.
MEMOS = ["a\r\nb", "a\nb", "a\rb", "ends in \\", "\\", "\\\"", "say \"hi\"", "\"", "a\\\"b", " # x ", "a,b", "\t", "null", "💳"]


def _files(path):
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/budget_id=*/**/part-*", recursive=True)}


def test_repair_rewrites_only_folders_that_differ(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-repair-"), "daily")
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
    odd = [(f"m{n}", "b1", "2025-06-02", memo) for n, memo in enumerate(MEMOS)]
    before = odd + [("edited", "b1", "2025-06-03", "old"), ("same", "b1", "2025-06-03", None),
                    ("moved", "b1", "2025-06-04", "x"), ("older", "b1", "2025-05-30", "x")]
    after = odd + [("edited", "b1", "2025-06-03", "new"), ("same", "b1", "2025-06-03", ""),
                   ("moved", "b2", "2025-06-05", "x"), ("older", "b1", "2025-05-30", "changed")]
    csv_export.export_daily_csv(spark, _state(spark, before), path, "2025-06-30", 60)
    files = _files(path)

    repaired = csv_export.repair_archive(spark, _state(spark, after), path, first, last)
    assert sorted(tuple(r) for r in repaired.collect()) == [
        ("b1", dt.date(2025, 6, 3), 2, 2, 1), ("b1", dt.date(2025, 6, 4), 1, 0, 0), ("b2", dt.date(2025, 6, 5), 0, 1, 0)]
    untouched = {name for name in files if name.split("/day=")[1][:2] in ("02", "30")}
    assert len(untouched) == 2 and untouched == {n for n, t in _files(path).items() if files.get(n) == t}
    rows = _read(spark, path)
    assert {r: rows[r]["memo"] for r in ("edited", "moved", "older")} == {"edited": "new", "moved": "x", "older": "x"}
    assert [rows[f"m{n}"]["memo"] for n in range(len(MEMOS))] == MEMOS

    assert csv_export.repair_archive(spark, _state(spark, after), path, first, last).count() == 0


def test_repair_fills_an_archive_that_is_missing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-repair-"), "daily")
    state = _state(spark, [("r1", "b1", "2025-06-02", "x"), ("r2", "b1", "2025-06-02", "y"), ("out", "b1", "2025-07-02", "z")])
    repaired = csv_export.repair_archive(spark, state, path, dt.date(2025, 6, 1), dt.date(2025, 6, 30)).collect()
    assert [tuple(r) for r in repaired] == [("b1", dt.date(2025, 6, 2), 0, 2, 0)]
    assert set(_read(spark, path)) == {"r1", "r2"}


def test_day_folders_are_written_in_place(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-place-"), "daily")
    # Made-up budgets with characters that folder names can't hold, and one without a name.
    budgets = ["plain", "a/b=c:%41 'é'?+ &", None]
    memos = [(f"m{n}", budgets[n % 3], f"2025-06-0{1 + n % 2}", memo) for n, memo in enumerate([*MEMOS, "", None])]
    rows = csv_export.csv_rows(_state(spark, memos))
    csv_export.write_day_folders(rows, path)
    csv_export.swap_day_folders(rows, f"{path}-by-spark")

    def texts(root):
        found = {}
        for name in glob.glob(f"{root}/budget_id=*/**/part-*", recursive=True):
            with open(name, "rb") as file:
                found[os.path.relpath(os.path.dirname(name), root)] = sorted(file.read().split(b"\n"))
        return found

    assert len(texts(path)) == 6 and texts(path) == texts(f"{path}-by-spark")
    assert [names for _, _, names in os.walk(path) if names] == [["part-day.csv"]] * 6
    read = csv_export.read_folders(spark, path).select("id", "budget_id", "year", "month", "day").collect()
    assert sorted(map(tuple, read)) == sorted((i, b, *day.split("-")) for i, b, day, _ in memos)


def test_folders_with_other_files_are_replaced_whole(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-other-"), "daily")
    old = [("kept", "b1", "2025-06-01", "x"), ("old", "b1", "2025-06-02", "x"), ("gone", "b1", "2025-06-03", "x")]
    csv_export.swap_day_folders(csv_export.csv_rows(_state(spark, old)), path)
    new = [("new", "b1", "2025-06-02", "y"), ("first", "b2", "2025-06-02", "y")]
    csv_export.export_daily_csv(spark, _state(spark, new), path, "2025-06-10", 8)
    assert set(_read(spark, path)) == {"kept", "new", "first"}


def test_a_read_opens_only_the_days_asked_for(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-days-"), "daily")
    csv_export.write_day_folders(csv_export.csv_rows(_state(spark, [
        (f"r{n}", "b1", f"2025-06-{n:02d}", "x") for n in range(1, 31)])), path)
    rows = csv_export.read_archive(spark, path, dt.date(2025, 6, 2), dt.date(2025, 6, 3))
    # Opening this file of another day would now fail.
    os.remove(f"{path}/budget_id=b1/year=2025/month=06/day=20/part-day.csv")
    assert {r["id"] for r in rows.collect()} == {"r2", "r3"}
