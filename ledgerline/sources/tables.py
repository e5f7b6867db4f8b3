"""Readers for the stored tables: ledger, rules, payloads and chat logs.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Readers return lazy DataFrames; filters and projections applied later reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.rules import Rules

LEDGER = "ledger_txns"
PAYLOADS = "api_payloads"
RULES = "match_rules"
CHAT_EVENTS = "chat_events"
CHAT_MESSAGES = "chat_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger of a data folder."""
    return read_table(spark, data_dir, LEDGER)


def read_rules(spark: SparkSession, data_dir: str) -> Rules:
    return Rules.from_table(read_table(spark, data_dir, RULES))


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYLOADS)


def read_chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHAT_EVENTS)


def read_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHAT_MESSAGES)
