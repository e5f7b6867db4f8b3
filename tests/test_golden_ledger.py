"""A fourteen-row ledger with hand-computed expectations for the models and reports.

The rows are made up for the test: two accounts, salary and interest income, a
starting balance, a transfer, fuel purchases, utility bills and a diner spelled
with curly quotes; one row is uncleared, one deleted and one has deleted NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions.rules import Rules
from ledgerline.operators import accounts, adhoc, cadence, enrich, models, reports, staging
from ledgerline.schema import LEDGER

AS_OF = dt.date(2025, 3, 15)
RULES = Rules(
    payee_corrections=[("SQ *CORNER CAFE%", "Corner Cafe"), ("Mia's%", "Mia's Diner")],
    recurring_fee=["%insurance%", "%annual fee%"],
    subscription=["%subscription%"],
    utility=["%electric%", "%water%"],
    frequency=["%haircut%", "%gas%"],
)

ROWS = [
    ("t01", "2025-01-01", 3000000, "cleared", False, "Starting Balance", "Inflow: Ready to Assign", "A"),
    ("t02", "2025-01-15", 2000000, "reconciled", False, "Employer", "Inflow: Ready to Assign", "A"),
    ("t03", "2025-01-31", -40005, "cleared", False, "Fuel Stop", "Gas", "B"),
    ("t04", "2025-03-01", -30000, "cleared", False, "Fuel Stop", "Gas", "B"),
    ("t05", "2025-03-11", -20000, "cleared", None, "Fuel Stop", "Gas", "B"),
    ("t06", "2025-01-10", -100000, "cleared", False, "Power Co", "Electric", "A"),
    ("t07", "2025-03-10", -125000, "cleared", False, "Power Co", "Electric", "A"),
    ("t08", "2025-02-14", 1000000, "cleared", False, "Employer", "Inflow: Ready to Assign", "A"),
    ("t09", "2025-01-20", 5000, "cleared", False, "Interest Paid", "Inflow: Ready to Assign", "A"),
    ("t10", "2025-01-21", -500000, "cleared", False, "Transfer : Savings", None, "A"),
    ("t11", "2025-03-12", -15000, "uncleared", False, "Mia’s Diner", "Restaurants", "B"),
    ("t12", "2025-03-20", -99000, "cleared", True, "Mia’s Diner", "Restaurants", "B"),
    ("t13", "2025-01-31", -12000, "cleared", False, "Mia‘s Diner", "Restaurants", "B"),
    ("t14", "2025-01-05", -7000, "cleared", False, None, "Groceries", "B"),
]


@pytest.fixture(scope="module")
def raw(spark):
    loaded = dt.datetime(2025, 3, 15, 12, 0, tzinfo=dt.timezone.utc)
    data = []
    for id_, d, amount, cleared, deleted, payee, category, account in ROWS:
        row = {f.name: None for f in LEDGER.fields}
        row.update(id=id_, budget_id="b1", date=dt.date.fromisoformat(d), amount=amount,
                   cleared=cleared, deleted=deleted, payee_name=payee, category_name=category,
                   account_id=account, account_name=account, load_timestamp=loaded)
        data.append(tuple(row[f.name] for f in LEDGER.fields))
    return spark.createDataFrame(data, LEDGER)


@pytest.fixture(scope="module")
def tx(raw):
    return enrich.enrich(staging.stage(raw, RULES), RULES)


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_staging_drops_unsettled_and_fixes_payees(raw):
    staged = staging.stage(raw, RULES)
    ids = {r["id"] for r in staged.collect()}
    assert len(ids) == 12 and "t11" not in ids and "t12" not in ids
    assert by(staged, "id", "payee_name")["t13"] == ("Mia's Diner",)


def test_spend_and_income_split(tx):
    assert {r["id"] for r in models.spend(tx).collect()} == {"t03", "t04", "t05", "t06", "t07", "t13"}
    assert {r["id"] for r in models.income(tx).collect()} == {"t02", "t08", "t09"}


def test_monthly_reports(tx):
    spend = reports.rpt_spend(models.spend(tx))
    income = reports.rpt_income(models.income(tx))
    assert by(spend, "year_month", "total_spend") == {
        "2025-01": (Decimal("152.01"),), "2025-03": (Decimal("175.00"),)}
    assert by(income, "year_month", "total_income") == {
        "2025-01": (Decimal("2005.00"),), "2025-02": (Decimal("1000.00"),)}
    savings = by(reports.rpt_savings(income, spend), "year_month",
                 "total_savings", "savings_rate", "savings_status")
    assert set(savings) == {"2025-01", "2025-02"}
    assert savings["2025-01"][0] == Decimal("1852.99")
    assert savings["2025-01"][1] == pytest.approx(0.924185, abs=1e-6)
    assert savings["2025-01"][2] == "saved"
    assert savings["2025-02"] == (None, None, None)


def test_weekly_report(tx):
    weekly = by(reports.rpt_weekly_spend(models.spend(tx)), "first_day_of_week",
                "total_spend", "pct_change", "top_payee_name")
    expect = {
        dt.date(2025, 1, 6): (Decimal("100.00"), None, "Power Co"),
        dt.date(2025, 1, 27): (Decimal("52.01"), -0.922707, "Fuel Stop"),
        dt.date(2025, 2, 24): (Decimal("30.00"), -0.733667, "Fuel Stop"),
        dt.date(2025, 3, 10): (Decimal("145.00"), 0.793103, "Power Co"),
    }
    assert set(weekly) == set(expect)
    for week, (total, change, payee) in expect.items():
        got = weekly[week]
        assert got[0] == total and got[2] == payee
        assert (got[1] is None and change is None) or got[1] == pytest.approx(change, abs=1e-6)


def test_card_usage(tx):
    usage = {r["account_id"]: r for r in accounts.card_usage(tx, AS_OF).collect()}
    a, b = usage["A"], usage["B"]
    assert (a["total_lifetime_spend"], a["total_lifetime_transaction_count"]) == (
        Decimal("-5780.00"), 6)
    assert a["days_since_last_use"] == 5
    assert (a["top_payee_name"], a["top_payee_spend"]) == ("Power Co", Decimal("225.00"))
    assert (a["top_payee_by_count_name"], a["top_payee_by_count_transactions"]) == ("Employer", 2)
    assert a["current_month_spend"] == Decimal("125.00")
    assert (b["total_lifetime_spend"], b["total_lifetime_transaction_count"]) == (
        Decimal("89.01"), 4)
    assert b["days_since_last_use"] == 14
    assert (b["top_payee_name"], b["top_payee_spend"]) == ("Fuel Stop", Decimal("70.01"))
    assert b["current_month_spend"] == Decimal("30.00")


def test_utilities_and_cadence(tx):
    util = by(cadence.utilities_changes(tx, RULES), "id", "previous_month_amount", "mom_change")
    assert util["t07"] == (Decimal("100.00"), 0.25)
    freq = cadence.transaction_frequency(cadence.select_categories(tx, RULES.frequency))
    gaps = by(freq, "id", "days_between", "months_between")
    assert gaps["t03"] == (None, None)
    assert gaps["t04"][0] == 29 and gaps["t04"][1] == pytest.approx(1.032854, abs=1e-6)
    assert gaps["t05"][0] == 10 and gaps["t05"][1] == pytest.approx(0.328542, abs=1e-6)
    forecast = cadence.next_projected_date(freq, AS_OF).collect()
    assert len(forecast) == 1
    assert forecast[0]["avg_days_between"] == 19.5
    assert forecast[0]["next_projected_date"] == dt.datetime(2025, 3, 30, 12, 0)


def test_adhoc_queries(raw):
    march = adhoc.total_spending(raw, "2025-03-01", "2025-03-31").collect()
    assert [(r["total_dollars"], r["transaction_count"]) for r in march] == [
        (Decimal("190.000"), 4)]
    span = adhoc.date_range_available(raw).collect()[0]
    assert (span["min_date"], span["max_date"]) == (dt.date(2025, 1, 1), dt.date(2025, 3, 20))
