"""Packaged streaming runs over a data folder: each takes (spark, data_dir).

Each run streams a table of the folder through its job into a fresh run folder
under the shared checkpoint folder, processes everything available, and
returns the final state read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schema
from ledgerline.functions.rules import Rules
from ledgerline.operators import reports
from ledgerline.plans import params
from ledgerline.plans.ledger_models import transactions
from ledgerline.operators.models import spend
from ledgerline.session import run_dir
from ledgerline.sources import tables
from ledgerline.streaming.chat_stream import run_chat_stream
from ledgerline.streaming.ledger_stream import current_ledger, run_payload_stream
from ledgerline.streaming.weekly_sums import latest_report, weekly_report_writer


#: Files of one micro-batch, so that a backlog doesn't arrive at once.
MAX_FILES = 1000


def table_stream_path(data_dir: str, name: str) -> str:
    """A glob naming one table of a folder, as the file stream source expects."""
    path = tables.table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "payload-stream")
    payloads = spark.readStream.option("maxFilesPerTrigger", MAX_FILES).schema(schema.PAYLOADS).parquet(
        table_stream_path(data_dir, tables.PAYLOADS))
    initial = tables.read_ledger(spark, data_dir)
    run_payload_stream(spark, payloads, f"{out}/ledger", f"{out}/checkpoint",
                       params.LOAD_DAYS_BACK)
    return current_ledger(spark, f"{out}/ledger", initial)


def weekly_report(ledger: DataFrame, rules: Rules) -> DataFrame:
    return reports.rpt_weekly_spend(spend(transactions(ledger, rules)))


def stream_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "weekly-stream")
    rules = tables.read_rules(spark, data_dir)
    payloads = spark.readStream.option("maxFilesPerTrigger", MAX_FILES).schema(schema.PAYLOADS).parquet(
        table_stream_path(data_dir, tables.PAYLOADS))
    initial = tables.read_ledger(spark, data_dir)
    root, report_root = f"{out}/ledger", f"{out}/report"
    run_payload_stream(spark, payloads, root, f"{out}/checkpoint", params.LOAD_DAYS_BACK,
                       after_write=weekly_report_writer(spark, root, initial, rules, report_root))
    latest = latest_report(spark, report_root)
    return weekly_report(initial, rules) if latest is None else latest


def stream_chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "chat-stream")
    events = spark.readStream.option("maxFilesPerTrigger", MAX_FILES).schema(schema.CHAT_EVENTS).parquet(
        table_stream_path(data_dir, tables.CHAT_EVENTS))
    run_chat_stream(spark, events, f"{out}/events", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/events")
