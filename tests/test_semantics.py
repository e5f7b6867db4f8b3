"""Edge cases that need their own rows: rounding, classification, zero weeks and bills,
row-counted lags, account keys, calendar age, forecast ties, key checks, time zones.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions.rules import Rules
from ledgerline.operators import accounts, cadence, enrich, quality, reports
from ledgerline.operators.adhoc import previous_week
from ledgerline.schema import LEDGER

RULES = Rules(utility=["%electric%"], frequency=["%gas%"])


def ledger(spark, rows):
    """rows: dicts of ledger fields; unspecified fields are NULL."""
    data = []
    for r in rows:
        row = {f.name: None for f in LEDGER.fields}
        row.update(budget_id="b", cleared="cleared", deleted=False,
                   load_timestamp=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
        row.update(r)
        if isinstance(row["date"], str):
            row["date"] = dt.date.fromisoformat(row["date"])
        data.append(tuple(row[f.name] for f in LEDGER.fields))
    return spark.createDataFrame(data, LEDGER)


def test_rounding_halves_away_from_zero(spark):
    df = ledger(spark, [{"id": "a", "amount": 1005}, {"id": "b", "amount": -1005},
                        {"id": "c", "amount": -4}, {"id": "d", "amount": None}])
    got = {r["id"]: (r["amount"], r["amount_spent"]) for r in enrich.to_currency(df).collect()}
    assert got["a"] == (Decimal("1.01"), Decimal("-1.01"))
    assert got["b"] == (Decimal("-1.01"), Decimal("1.01"))
    assert got["c"] == (Decimal("0.00"), Decimal("0.00"))
    assert got["d"] == (None, None)


@pytest.mark.parametrize("payee,kind", [
    ("Pinterest", "interest"), ("Transfer interest", "transfer"), ("TRANSFER : Savings", "transfer"),
    ("Sav Increase Int Paid", "interest"), (None, "non-transfer"), ("", "non-transfer"),
    ("My transfer", "non-transfer"),
])
def test_classification_by_substring(spark, payee, kind):
    df = ledger(spark, [{"id": "a", "payee_name": payee}])
    assert enrich.classify_type(df).collect()[0]["transaction_type"] == kind


def test_zero_week_has_zero_change(spark):
    weekly = spark.createDataFrame(
        [("b", dt.date(2025, 1, 6), Decimal("0.00")), ("b", dt.date(2025, 1, 13), Decimal("5.00"))],
        "budget_id string, first_day_of_week date, total_spend decimal(28,2)")
    got = {r["first_day_of_week"]: r["pct_change"]
           for r in reports.week_over_week(weekly).collect()}
    assert got[dt.date(2025, 1, 6)] == 0.0 and got[dt.date(2025, 1, 13)] == 1.0


def test_utility_lags_count_rows_not_months(spark):
    rows = [{"id": f"u{m:02d}", "date": dt.date(2024, m, 5), "amount": -1000 * m,
             "payee_name": "Power Co", "category_name": "Electric"} for m in range(1, 13)]
    rows.append({"id": "u13", "date": "2025-01-05", "amount": -26000, "payee_name": "Power Co",
                 "category_name": "Electric"})
    rows += [{"id": "z1", "date": "2024-01-01", "amount": 0, "payee_name": "Water",
              "category_name": "Electric"},
             {"id": "z2", "date": "2024-02-01", "amount": -500, "payee_name": "Water",
              "category_name": "Electric"}]
    tx = enrich.enrich(ledger(spark, rows), RULES)
    got = {r["id"]: r for r in cadence.utilities_changes(tx, RULES).collect()}
    assert got["u13"]["previous_year_amount"] == Decimal("1.00")
    assert got["u13"]["yoy_change"] == 25.0
    assert all(got[f"u{m:02d}"]["previous_year_amount"] is None for m in range(1, 13))
    assert got["z2"]["previous_month_amount"] == Decimal("0.00") and got["z2"]["mom_change"] is None


def test_account_keys_with_nulls_and_renames(spark):
    rows = [{"id": "a1", "date": "2025-04-10", "amount": -1000, "account_id": "A",
             "account_name": "Old name", "payee_name": "Shop", "category_name": "Food"},
            {"id": "a2", "date": "2025-04-11", "amount": -2000, "account_id": "A",
             "account_name": "New name", "payee_name": "Shop", "category_name": "Food"},
            {"id": "n1", "date": "2025-04-12", "amount": -3000, "account_id": "N",
             "account_name": None, "payee_name": "Shop", "category_name": "Food"}]
    tx = enrich.enrich(ledger(spark, rows), RULES)
    got = {(r["account_id"], r["account_name"]): r
           for r in accounts.card_usage(tx, "2025-04-30").collect()}
    assert set(got) == {("A", "Old name"), ("A", "New name"), ("N", None)}
    unkeyed = got[("N", None)]
    assert unkeyed["total_lifetime_spend"] == Decimal("3.00")
    assert unkeyed["top_payee_name"] is None and unkeyed["last_transaction_date"] is None
    assert unkeyed["current_month_spend"] == Decimal("0.00")
    assert unkeyed["current_month_transaction_count"] == 0
    assert got[("A", "New name")]["current_month_spend"] == Decimal("2.00")


def test_calendar_age_and_forecast_ties(spark):
    rows = [{"id": "g1", "date": "2025-01-31", "amount": -1, "category_name": "Gas"},
            {"id": "g2", "date": "2025-02-28", "amount": -1, "category_name": "Gas"},
            {"id": "g3", "date": "2025-03-10", "amount": -1, "category_name": "Gas"},
            {"id": "g4", "date": "2025-03-10", "amount": -1, "category_name": "Gas"}]
    tx = enrich.enrich(ledger(spark, rows), RULES)
    freq = cadence.transaction_frequency(cadence.select_categories(tx, RULES.frequency))
    got = {r["id"]: r for r in freq.collect()}
    assert got["g2"]["days_between"] == 28
    assert got["g2"]["months_between"] == pytest.approx(28 / 30.4375)
    assert got["g4"]["days_between"] == 0 and got["g4"]["last_date"] == dt.date(2025, 3, 10)
    forecast = cadence.next_projected_date(freq, "2025-04-30").collect()
    assert sorted(r["id"] for r in forecast) == ["g3", "g4"]
    assert {r["rnk"] for r in forecast} == {1}


def test_key_checks_count_each_fault_once(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "id string")
    got = {r["check"]: r["failures"] for r in quality.key_checks(df, "m", "id").collect()}
    assert got == {"unique": 1, "not_null": 1}
    assert [r["id"] for r in quality.unique_violations(df, "id").collect()] == ["x"]


def test_local_load_time_ignores_session_time_zone(spark):
    # Instants on both sides of the 2025-03-09 daylight-saving change in Chicago.
    instants = [dt.datetime(2025, 3, 9, 7, 59, 59, 123456, tzinfo=dt.timezone.utc),
                dt.datetime(2025, 3, 9, 8, 0, 0, tzinfo=dt.timezone.utc)]
    df = ledger(spark, [{"id": str(i), "load_timestamp": t} for i, t in enumerate(instants)])
    expected = {"0": dt.datetime(2025, 3, 9, 1, 59, 59, 123456),
                "1": dt.datetime(2025, 3, 9, 3, 0, 0)}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Kolkata", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r["id"]: r["load_timestamp_ct"]
                   for r in enrich.localize_load_time(df).collect()}
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_weekly_digest_previous_week():
    assert previous_week("2025-04-30") == (dt.date(2025, 4, 21), dt.date(2025, 4, 27))
    assert previous_week("2025-04-28") == (dt.date(2025, 4, 21), dt.date(2025, 4, 27))
