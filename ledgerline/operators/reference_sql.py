"""DuckDB statements that state what the packaged queries return.

They are tests of the Spark plans, not an execution path: each statement runs
over the input tables registered under their names (``ledger_txns``,
``match_rules``, ``api_payloads``, ``chat_events``, ``chat_messages``) with the
same report parameters as ``plans.params``. The staged and enriched ledger is a
shared fragment spliced in where a statement names it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
FRAGMENT = "enriched_transactions"

# Query name -> statement file (without .sql), for every query whose result
# can be stated exactly in SQL.
QUERY_SQL = {
    "normalize_apostrophes": "plain_apostrophes",
    "correct_payees": "corrected_payees",
    "keep_settled": "settled_rows",
    "stage_transactions": "stage_transactions",
    "add_calendar": "calendar_columns",
    "to_currency": "currency_amounts",
    "classify_type": "transaction_types",
    "tag_categories": "category_tags",
    "localize_load_time": "chicago_load_time",
    "enrich_transactions": "enrich_transactions",
    "spend_rows": "spend_rows",
    "income_rows": "income_rows",
    "rpt_spend": "monthly_spend",
    "rpt_income": "monthly_income",
    "rpt_savings": "monthly_savings",
    "weekly_totals": "weekly_spend_totals",
    "week_over_week": "week_over_week_change",
    "top_payee_per_week": "weekly_top_payee",
    "rpt_weekly_spend": "weekly_spend_report",
    "category_month_spend": "category_month_spend",
    "fee_subscription_monthly": "fee_subscription_monthly",
    "payee_month_spend": "payee_month_spend",
    "transfer_pairs": "transfer_pairs",
    "category_budget_variance": "category_budget_variance",
    "account_balance_history": "account_balance_history",
    "account_lifetime": "account_lifetime",
    "account_current_month": "account_current_month",
    "group_totals": "account_payee_totals",
    "top_payee_by_spend": "top_payee_by_spend",
    "top_payee_by_count": "top_payee_by_count",
    "last_transaction": "last_transaction",
    "top_category_all_time": "top_category_all_time",
    "top_category_current_month": "top_category_current_month",
    "card_usage": "account_usage",
    "account_renames": "account_renames",
    "select_categories": "tracked_category_rows",
    "purchase_gaps": "purchase_gaps",
    "transaction_frequency": "purchase_frequency",
    "average_gap": "average_purchase_gap",
    "next_projected_date": "next_purchase_forecast",
    "utilities_changes": "utility_bill_changes",
    "filter_ledger": "filtered_ledger_rows",
    "spending_by_category": "spending_by_category",
    "spending_by_payee": "spending_by_payee",
    "total_spending": "total_spending",
    "date_range_available": "date_range_available",
    "recent_transactions": "recent_transactions",
    "weekly_digest": "weekly_digest",
    "payee_name_variants": "payee_name_variants",
    "payee_correction_job": "corrected_ledger",
    "unique_violations": "repeated_payload_ids",
    "recent_history": "recent_messages",
    "chat_conversation_history": "conversation_history",
    "normalize_chat_events": "chat_questions",
    "stream_chat_events": "chat_questions",
    "payload_quarantine": "payload_rejections",
    "null_violations": "objects_without_id",
    "extract_payee_questions": "last_purchase_questions",
    "last_purchase_lookup": "last_purchase_matches",
    "last_purchase_answers": "last_purchase_answers",
    "split_category_lines": "split_category_lines",
    "merchant_recurrence": "regular_payees",
    "suggest_payee_rules": "payee_rule_suggestions",
    "suggest_missing_categories": "category_suggestions",
    "reconcile_bot_and_reports": "bot_and_report_totals",
    "quality_report": "key_checks",
    "build_ledger_models": "key_checks",
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The statement of a file, with the shared fragment spliced in."""
    text = _read(name)
    marker = f"/*{FRAGMENT}*/"
    if marker in text:
        text = text.replace(marker, "\n" + _read(f"{FRAGMENT}.fragment") + "\n")
    return text


def query_sql(query: str) -> str:
    return statement(QUERY_SQL[query])
