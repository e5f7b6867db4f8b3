"""Sketch bounds, series positions, chat parsing and model laws."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import approx, chat, models, reports
from ledgerline.operators.sequence import lag_rows, previous_dates, with_positions
from ledgerline.plans import queries
from tests.conftest import data_root


@pytest.fixture(scope="module")
def spend(spark):
    return queries.spend_rows(spark, os.path.join(data_root(), "sf0.01")).cache()


def test_distinct_payees_within_five_percent(spend):
    exact = {(r[0], r[1]): r[2] for r in spend.groupBy("budget_id", "year_month")
             .agg(F.countDistinct("payee_name")).collect()}
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_payees_monthly(spend).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_heavy_hitters_bounds(spend):
    named = spend.filter(F.col("payee_name").isNotNull())
    counts = {(r[0], r[1]): r[2] for r in named.groupBy("budget_id", "payee_name").count().collect()}
    totals = {r[0]: r[1] for r in named.groupBy("budget_id").count().collect()}
    got = {(r[0], r[1]): r[2] for r in approx.approx_top_payees(spend).collect()}
    for (budget, payee), c in counts.items():
        share = c / totals[budget]
        if share >= 0.05:
            assert (budget, payee) in got
        if share < 0.025:
            assert (budget, payee) not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.1 * counts[key]


def test_quantiles_rank_error(spend):
    purchases = spend.filter((F.col("amount_spent") > 0) & F.col("category_name").isNotNull())
    groups: dict = {}
    for r in purchases.select("budget_id", "category_name", "amount_spent").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = {(r[0], r[1]): r for r in approx.approx_spend_quantiles(spend).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        assert row["n"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            assert v in values
            below = sum(1 for x in values if x < v) / len(values)
            at_or_below = sum(1 for x in values if x <= v) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (key, q)


def test_positions_and_lags_equal_window_functions(spark):
    # Made-up series with ties on a date, NULL dates and a NULL series key.
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = rnd.choice(["a", "b", None])
        day = None if rnd.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(rnd.randint(0, 40))
        rows.append((f"id{i:04d}", key, day, rnd.randint(-50, 50)))
    df = spark.createDataFrame(rows, "id string, k string, date date, v int")
    w = Window.partitionBy("k").orderBy(F.col("date").asc_nulls_last(), "id")
    expected = {r["id"]: (r["p"], r["l1"], r["l3"]) for r in df.select(
        "id", F.row_number().over(w).alias("p"), F.lag("v", 1).over(w).alias("l1"),
        F.lag("v", 3).over(w).alias("l3")).collect()}
    positioned = with_positions(df, ["k"])
    lagged = lag_rows(lag_rows(positioned, ["k"], {"v": "l1"}, 1), ["k"], {"v": "l3"}, 3)
    got = {r["id"]: (r["__position"], r["l1"], r["l3"]) for r in lagged.collect()}
    assert got == expected

    dated = df.filter(F.col("date").isNotNull() & F.col("k").isNotNull())
    w2 = Window.partitionBy("k").orderBy("date", "id")
    expected_prev = {r["id"]: r["p"] for r in dated.select(
        "id", F.lag("date").over(w2).alias("p")).collect()}
    got_prev = {r["id"]: r["last_date"] for r in previous_dates(dated, ["k"]).collect()}
    assert got_prev == expected_prev


@pytest.mark.parametrize("text,payee", [
    ("when was my last purchase from Amazon.com?", "Amazon"),
    ("What was my last purchase?", None),
    ("last time I had a transaction from FALCON BAKERY.", "FALCON BAKERY"),
    ("Last transaction AT  Corner   Cafe!", "Corner   Cafe"),
    ("what was my last purchase at", None),
])
def test_payee_extraction(spark, text, payee):
    # Made-up chat questions.
    df = spark.createDataFrame([("e1", "b", text, dt.datetime(2025, 1, 1))],
                               "event_id string, budget_id string, text string, event_time timestamp")
    rows = chat.extract_payee_questions(df).collect()
    assert len(rows) == 1 and rows[0]["payee"] == payee


def test_answer_formatting(spark):
    # Made-up lookups: a refund, a purchase with half a cent, and no match.
    df = spark.createDataFrame(
        [("e1", "b", "corner", "t1", dt.date(2025, 3, 1), "Corner Cafe", Decimal("-12.500")),
         ("e2", "b", "mart", "t2", dt.date(2025, 3, 2), "", Decimal("3.005")),
         ("e3", "b", "nowhere", None, None, None, None)],
        "event_id string, budget_id string, payee string, match_id string, match_date date, "
        "match_payee_name string, amount_dollars decimal(38,3)")
    got = {r["event_id"]: r["answer"] for r in chat.answer_text(df).collect()}
    assert got["e1"] == "Your last transaction at Corner Cafe was on 2025-03-01 for $-12.50."
    assert got["e2"] == "Your last transaction at mart was on 2025-03-02 for $3.01."
    assert got["e3"] == "I couldn't find any transactions matching 'nowhere'."


def test_spend_and_income_are_disjoint_and_weeks_sum_to_months(spark):
    d = os.path.join(data_root(), "sf0.01")
    tx = queries.enrich_transactions(spark, d)
    spend, income = models.spend(tx), models.income(tx)
    assert spend.join(income, "id").count() == 0
    weekly = reports.weekly_totals(spend).groupBy("budget_id").agg(F.sum("total_spend").alias("w"))
    monthly = reports.rpt_spend(spend).groupBy("budget_id").agg(F.sum("total_spend").alias("m"))
    assert weekly.join(monthly, "budget_id").filter(F.col("w") != F.col("m")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    d = os.path.join(data_root(), "sf0.01")
    base = queries.card_usage(spark, d)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        other = queries.card_usage(spark, d)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
