"""Plan properties that keep the queries cheap at scale.

* no Python evaluation anywhere and no nested-loop or cartesian joins;
* every window is partitioned (no window gathers all rows into one task);
* scans read only the columns a query uses;
* top-k rankings are limited on the map side before their shuffle.
"""

from __future__ import annotations

import os
import re

import pytest

from ledgerline.plans import queries
from tests.conftest import data_root

LAZY_QUERIES = [
    "normalize_apostrophes", "correct_payees", "keep_settled", "stage_transactions",
    "add_calendar", "to_currency", "classify_type", "tag_categories", "localize_load_time",
    "enrich_transactions", "spend_rows", "income_rows", "rpt_spend", "rpt_income",
    "rpt_savings", "weekly_totals", "week_over_week", "top_payee_per_week",
    "rpt_weekly_spend", "category_month_spend", "fee_subscription_monthly",
    "payee_month_spend", "account_lifetime", "account_current_month", "group_totals",
    "top_payee_by_spend", "top_payee_by_count", "last_transaction", "top_category_all_time",
    "top_category_current_month", "card_usage", "account_renames", "select_categories",
    "purchase_gaps", "transaction_frequency", "average_gap", "next_projected_date",
    "utilities_changes", "filter_ledger", "spending_by_category", "spending_by_payee",
    "total_spending", "date_range_available", "recent_transactions", "payee_name_variants",
    "quality_report", "approx_distinct_payees_monthly", "approx_top_payees",
    "approx_spend_quantiles", "read_envelopes", "conform_raw",
    "payload_quarantine", "unique_violations", "null_violations",
    "normalize_chat_events", "extract_payee_questions",
    "last_purchase_lookup", "last_purchase_answers", "recent_history", "transfer_pairs",
    "category_budget_variance", "account_balance_history",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_no_unbounded_joins(spark, small, name):
    plan = plan_text(getattr(queries, name)(spark, small))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"]:
        assert bad not in plan, f"{name}: {bad}"
    # A window operator prints as "Window [functions], [partition keys], [order]".
    for keys in re.findall(r"Window \[.*\], \[(.*?)\], \[", plan):
        assert keys.strip(), f"{name}: unpartitioned window"


def test_scans_are_pruned_and_filtered(spark, small):
    plan = plan_text(queries.rpt_spend(spark, small))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1).split(",")
    assert len(read) < 12, read
    assert "memo" not in " ".join(read) and "subtransactions" not in " ".join(read)
    assert "PushedFilters: [" in plan and "cleared" in plan


@pytest.mark.parametrize("name", ["top_payee_by_spend", "last_transaction", "spending_by_payee",
                                  "recent_transactions", "recent_history",
                                  "next_projected_date"])
def test_top_k_is_limited_before_the_shuffle(spark, small, name):
    plan = plan_text(getattr(queries, name)(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan, name
