"""Packaged queries: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` holds the tables as ``<data_dir>/<table>.parquet``. Report
parameters come from ``plans.params``. Queries that write (loads, model builds,
exports) write under a fresh run folder in the shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.rules import Rules
from ledgerline.operators import (accounts, adhoc, approx, cadence, chat, enrich, history,
                                  models, payees, quality, reconcile, recurrence, reports, splits,
                                  staging, transfers)
from ledgerline.plans import jobs, monthly_refresh, params
from ledgerline.plans.ledger_models import checked_models
from ledgerline.plans.ledger_models import transactions as build_transactions
from ledgerline.schema import LEDGER_COLUMNS
from ledgerline.session import run_dir
from ledgerline.sources import csv_export, envelopes, tables, versions


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_ledger(spark, data_dir)


def _rules(spark: SparkSession, data_dir: str) -> Rules:
    return tables.read_rules(spark, data_dir)


def _tx(spark: SparkSession, data_dir: str, rules: Rules | None = None,
        needed: Column | None = None) -> DataFrame:
    """The enriched transactions; ``needed`` limits the ledger rows that are read.

    Enrichment keeps ``date`` and ``category_name`` as they are, so a condition on them
    holds for the same rows before it, where it reaches the scan.
    """
    raw = _raw(spark, data_dir)
    return build_transactions(raw if needed is None else raw.filter(needed),
                              rules or _rules(spark, data_dir))


def _usage(spark: SparkSession, data_dir: str, needed: Column | None = None) -> DataFrame:
    return accounts.usage_rows(_tx(spark, data_dir, needed=needed))


def _tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = _rules(spark, data_dir)
    since = F.col("date") >= F.lit(cadence.TRACKING_START)
    return cadence.select_categories(_tx(spark, data_dir, rules, since), rules.frequency)


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.spend(_tx(spark, data_dir))


def _freq(spark: SparkSession, data_dir: str) -> DataFrame:
    return cadence.transaction_frequency(_tracked(spark, data_dir))


# Staging and enrichment steps, each over the whole raw ledger.

def normalize_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.normalize_apostrophes(_raw(spark, data_dir)).select(
        "id", "budget_id", "payee_name")


def correct_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.correct_payees(_raw(spark, data_dir), _rules(spark, data_dir)).select(
        "id", "budget_id", "payee_name")


def keep_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.keep_settled(_raw(spark, data_dir))


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage(_raw(spark, data_dir), _rules(spark, data_dir))


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.add_calendar(_raw(spark, data_dir))


def to_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.to_currency(_raw(spark, data_dir))


def classify_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.classify_type(_raw(spark, data_dir))


def tag_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.tag_categories(_raw(spark, data_dir), _rules(spark, data_dir))


def localize_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.localize_load_time(_raw(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tx(spark, data_dir)


def spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spend(spark, data_dir)


def income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.income(_tx(spark, data_dir))


# Monthly and weekly reports.

def rpt_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rpt_spend(_spend(spark, data_dir))


def rpt_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rpt_income(models.income(_tx(spark, data_dir)))


def rpt_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _tx(spark, data_dir)
    return reports.rpt_savings(reports.rpt_income(models.income(tx)),
                               reports.rpt_spend(models.spend(tx)))


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_totals(_spend(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.week_over_week(reports.weekly_totals(_spend(spark, data_dir)))


def top_payee_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_payee_per_week(_spend(spark, data_dir))


def rpt_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rpt_weekly_spend(_spend(spark, data_dir))


def category_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_month_spend(_spend(spark, data_dir))


def category_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_budget_variance(reports.category_month_spend(_spend(spark, data_dir)))


def payee_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payee_month_spend(_spend(spark, data_dir))


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfers.transfer_pairs(_raw(spark, data_dir))


def fee_subscription_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _tx(spark, data_dir)
    return reports.fee_subscription_monthly(tx.filter(models.is_spend()))


# Account usage.

def account_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_lifetime(_usage(spark, data_dir), params.REPORT_AS_OF)


def account_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    month = accounts.in_month(params.REPORT_AS_OF)
    return accounts.account_current_month(_usage(spark, data_dir, month), params.REPORT_AS_OF)


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.group_totals(_usage(spark, data_dir))


def top_payee_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.top_payee_by_spend(accounts.group_totals(_usage(spark, data_dir)))


def top_payee_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.top_payee_by_count(accounts.group_totals(_usage(spark, data_dir)))


def last_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.last_transaction(_usage(spark, data_dir))


def top_category_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.top_category_all_time(
        accounts.category_totals(_usage(spark, data_dir), params.REPORT_AS_OF))


def top_category_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    month = accounts.in_month(params.REPORT_AS_OF)
    return accounts.top_category_current_month(
        accounts.category_totals(_usage(spark, data_dir, month), params.REPORT_AS_OF))


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.card_usage(_tx(spark, data_dir), params.REPORT_AS_OF)


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_balance_history(staging.keep_settled(_raw(spark, data_dir)))


def account_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_renames(_raw(spark, data_dir))


# Cadence models.

def select_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tracked(spark, data_dir)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cadence.purchase_gaps(_tracked(spark, data_dir)).select(
        "id", "budget_id", "category_name", "date", "last_date", "days_between")


def transaction_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _freq(spark, data_dir)


def average_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return cadence.average_gap(_freq(spark, data_dir), params.REPORT_AS_OF)


def next_projected_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cadence.next_projected_date(_freq(spark, data_dir), params.REPORT_AS_OF)


def utilities_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = _rules(spark, data_dir)
    return cadence.utilities_changes(_tx(spark, data_dir, rules), rules)


# Ad-hoc queries of the chat bot.

def filter_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.filter_ledger(_raw(spark, data_dir), params.ADHOC_START, params.ADHOC_END,
                               category=None, payee=params.ADHOC_PAYEE_FILTER).select(
        "id", "budget_id", "date", "payee_name", "category_name", "amount")


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.spending_by_category(_raw(spark, data_dir), params.ADHOC_START,
                                      params.ADHOC_END)


def spending_by_payee(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.spending_by_payee(_raw(spark, data_dir), params.ADHOC_START, params.ADHOC_END,
                                   limit=params.PAYEE_LIMIT)


def total_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.total_spending(_raw(spark, data_dir), params.ADHOC_START, params.ADHOC_END)


def date_range_available(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.date_range_available(_raw(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.recent_transactions(_raw(spark, data_dir), params.ADHOC_START,
                                     params.ADHOC_END, limit=params.RECENT_LIMIT)



def payee_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return payees.payee_name_variants(_raw(spark, data_dir), _rules(spark, data_dir))


def payee_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrects a stored ledger in place: a copy made for the run, so the data folder stays as it is."""
    root = f"{run_dir(spark, 'payee-correction')}/ledger"
    versions.store_version(_raw(spark, data_dir), root)
    jobs.correct_stored_payees(spark, _rules(spark, data_dir), root)
    return versions.read_current(spark, root)


def build_ledger_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.build_ledger_models(spark, _raw(spark, data_dir), _rules(spark, data_dir),
                                    params.REPORT_AS_OF, run_dir(spark, "models"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks of the models, built from one stored copy of the transactions model."""
    path = f"{run_dir(spark, 'quality')}/transactions"
    jobs.write_table(_tx(spark, data_dir), path)
    return quality.quality_report(checked_models(spark.read.parquet(path)))


# Upkeep of payees and categories.

def suggest_payee_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return payees.suggest_payee_rules(_tx(spark, data_dir))


def suggest_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return payees.suggest_missing_categories(_tx(spark, data_dir))


def split_category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.category_lines(stage_transactions(spark, data_dir))


def merchant_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.merchant_recurrence(_spend(spark, data_dir), params.REPORT_AS_OF)


# Approximate summaries of spending.

def approx_distinct_payees_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_payees_monthly(_spend(spark, data_dir))


def approx_top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_payees(_spend(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(_spend(spark, data_dir))


# Loading landed API payloads.

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_payloads(spark, data_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.applicable(jobs.load_records(_payloads(spark, data_dir), params.LOADED_AT))


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.read_envelopes(_payloads(spark, data_dir))


def conform_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_records(_payloads(spark, data_dir), params.LOADED_AT)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.quarantine(_payloads(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_violations(_payloads(spark, data_dir), "payload_id")


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_violations(read_envelopes(spark, data_dir), "id").select(
        "payload_id", "position")


def _load(spark: SparkSession, data_dir: str, full_refresh: bool) -> DataFrame:
    out = run_dir(spark, "full-refresh" if full_refresh else "incremental-load")
    ledger = jobs.run_load(spark, _raw(spark, data_dir), _payloads(spark, data_dir), out,
                           params.LOAD_AS_OF, params.LOADED_AT, params.LOAD_DAYS_BACK,
                           full_refresh=full_refresh)
    return ledger.select(*LEDGER_COLUMNS)


def ingest_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, full_refresh=False)


def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, full_refresh=True)


def reconcile_bot_and_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile_bot_and_reports(_raw(spark, data_dir), _rules(spark, data_dir))


def scheduled_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    version = jobs.scheduled_refresh(
        spark, _raw(spark, data_dir), _payloads(spark, data_dir), _rules(spark, data_dir),
        f"{run_dir(spark, 'scheduled')}/ledger", params.LOAD_AS_OF, params.LOADED_AT, params.LOAD_DAYS_BACK,
        params.PAYEE_LIMIT)
    return spark.read.parquet(f"{version}/weekly_digest")


def refresh_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all payloads into a monthly copy of the ledger, and compares the monthly figures."""
    rules = _rules(spark, data_dir)
    stored = monthly_refresh.store_monthly(_raw(spark, data_dir), rules, run_dir(spark, "monthly"))
    return monthly_refresh.refresh_touched_months(spark, stored, _payloads(spark, data_dir), rules, params.LOADED_AT)


def ledger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{run_dir(spark, 'history')}/ledger_versions"
    jobs.write_table(history.version_history(_raw(spark, data_dir), _records(spark, data_dir)), out)
    return spark.read.parquet(out)


def weekly_spend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the revision log and the weekly totals after the last load; returns the log."""
    out = run_dir(spark, "revisions")
    states = history.transaction_states(_raw(spark, data_dir), _records(spark, data_dir))
    jobs.write_table(models.weekly_spend_places(states, _rules(spark, data_dir), keep=["loaded"]), f"{out}/states")
    stored = spark.read.parquet(f"{out}/states")
    jobs.write_table(history.weekly_spend_revisions(stored), f"{out}/revisions")
    jobs.write_table(history.latest_weekly_totals(stored), f"{out}/weekly_totals")
    return spark.read.parquet(f"{out}/revisions")


# The chat bot's tables.

def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.normalize_chat_events(tables.read_chat_events(spark, data_dir))


def normalize_chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _questions(spark, data_dir)


def extract_payee_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.extract_payee_questions(_questions(spark, data_dir))


def last_purchase_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few questions are stored first: the lookup needs them several times."""
    asked = f"{run_dir(spark, 'last-purchase')}/questions"
    jobs.write_table(chat.extract_payee_questions(_questions(spark, data_dir)), asked)
    return chat.last_purchase_lookup(_raw(spark, data_dir), spark.read.parquet(asked))


def last_purchase_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.answer_text(last_purchase_lookup(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.recent_history(tables.read_chat_messages(spark, data_dir),
                               params.HISTORY_MESSAGES)


def chat_conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{run_dir(spark, 'history')}/conversation_history"
    jobs.write_conversation_history(tables.read_chat_messages(spark, data_dir), out,
                                    params.HISTORY_MESSAGES)
    return spark.read.parquet(out)


def weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{run_dir(spark, 'digest')}/weekly_digest"
    jobs.write_weekly_digest(_raw(spark, data_dir), params.REPORT_AS_OF, out, params.PAYEE_LIMIT)
    return spark.read.parquet(out)
