"""Jobs that write tables: the load run, the model build, payee correction, digests.

Every job takes its input DataFrames and output folders as arguments. Stored
tables are Parquet. A job that reads back what it wrote (the model build, the
loads) cuts the lineage there, so a lost executor recomputes from the last
written table rather than from the raw inputs.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.rules import Rules
from ledgerline.operators import adhoc, chat, enrich, ingest, quality, staging
from ledgerline.plans.ledger_models import MODEL_NAMES, models_of_reports, models_of_transactions
from ledgerline.schema import LEDGER_COLUMNS
from ledgerline.session import run_dir
from ledgerline.sources import csv_export, envelopes, versions

# Independent models are written by this many concurrent Spark jobs.
MODEL_THREADS = 4


class CheckFailed(RuntimeError):
    """A declared key check found failures; the run stops."""


def write_table(df: DataFrame, path: str) -> None:
    """Store a table, replacing an earlier version at the same path."""
    df.write.mode("overwrite").parquet(path)


def build_ledger_models(spark: SparkSession, raw: DataFrame, rules: Rules, as_of,
                        out_dir: str, threads: int = MODEL_THREADS) -> DataFrame:
    """Build and store the twelve models, then run the key checks on the stored tables.

    The staged and enriched tables are written first and read back, so every
    downstream model scans stored Parquet (pruned to its columns) instead of
    recomputing the cleaning steps. Models made from others read those once they are
    stored. Independent models are written by concurrent jobs. A failing check raises
    ``CheckFailed``.
    """
    paths = {name: f"{out_dir}/{name}" for name in MODEL_NAMES}
    write_table(staging.stage(raw, rules), paths["stage_transactions"])
    staged = spark.read.parquet(paths["stage_transactions"])
    write_table(enrich.enrich(staged, rules), paths["transactions"])
    tx = spark.read.parquet(paths["transactions"])
    stored: dict[str, DataFrame] = {"stage_transactions": staged, "transactions": tx}

    def store(models: dict[str, DataFrame]) -> None:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for done in [pool.submit(write_table, model, paths[n]) for n, model in models.items()]:
                done.result()
        stored.update({name: spark.read.parquet(paths[name]) for name in models})

    store(models_of_transactions(tx, rules, as_of))
    store(models_of_reports(stored, as_of))
    report = quality.quality_report(stored)
    failed = report.filter(F.col("failures") > 0).collect()
    if failed:
        raise CheckFailed(", ".join(f"{r['model']}.{r['column_name']} {r['check']}: "
                                    f"{r['failures']}" for r in failed))
    return report


def correct_stored_payees(spark: SparkSession, rules: Rules, root: str) -> None:
    """Correct the payee names of the ledger whose versions are stored under ``root``; later runs read the result."""
    raw = versions.read_current(spark, root)
    versions.store_version(staging.correct_payees(raw, rules).select(*LEDGER_COLUMNS), root)


def load_records(payloads: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Conformed records of every landed payload (invalid bodies give none)."""
    return envelopes.conform_raw(envelopes.read_envelopes(payloads), loaded_at)


def run_load(spark: SparkSession, ledger: DataFrame, payloads: DataFrame, out_dir: str,
             as_of, loaded_at: dt.datetime, days_back: int = 14,
             full_refresh: bool = False, export_path: str | None = None) -> DataFrame:
    """The load run: validate, quarantine, window, upsert, store, and export daily CSV.

    Writes ``quarantine`` and ``ledger`` under ``out_dir`` and the CSV export to
    ``export_path`` (default ``out_dir/daily_csv``). Returns the stored ledger.
    Applying the same payloads and ``loaded_at`` again writes the same table.
    """
    # Bodies are parsed once and stored; the quarantine, the upsert and the export share them.
    # Payloads that landed twice stay in: a copy can't change which record is the last.
    work = run_dir(spark, "load")
    parsed = f"{work}/items"
    write_table(envelopes.parse_items(payloads), parsed)
    items = spark.read.parquet(parsed)
    write_table(envelopes.rejected_items(items), f"{out_dir}/quarantine")
    records = envelopes.applicable(
        envelopes.conform_raw(envelopes.envelope_records(items), loaded_at))
    batch = ingest.select_load_window(records, as_of, days_back, full_refresh)
    write_table(ingest.latest_records(batch).select(*LEDGER_COLUMNS), f"{work}/upserts")
    upsert = ingest.upsert if full_refresh else ingest.upsert_recent
    write_table(upsert(ledger, spark.read.parquet(f"{work}/upserts")), f"{out_dir}/ledger")
    csv_export.export_daily_csv(spark, ingest.latest_records(records),
                                export_path or f"{out_dir}/daily_csv", as_of, days_back)
    return spark.read.parquet(f"{out_dir}/ledger")


def write_weekly_digest(raw: DataFrame, as_of, out_path: str, limit: int = 200) -> None:
    write_table(adhoc.weekly_digest(raw, as_of, limit), out_path)


def write_conversation_history(messages: DataFrame, out_path: str, n: int = 20) -> None:
    write_table(chat.conversation_history(messages, n), out_path)


def scheduled_refresh(spark: SparkSession, ledger: DataFrame, payloads: DataFrame, rules: Rules, root: str,
                      as_of, loaded_at: dt.datetime, days_back: int = 14, limit: int = 200) -> str:
    """The whole scheduled run: load, correct payees, build and check the models, write the digest.

    Each stage reads what the one before it stored. All tables of the run lie in one new version
    under ``root``, which is published at the end: ``ledger``, ``models``, ``weekly_digest``, and
    ``load`` with the quarantine and the CSV export. A failed stage or key check stops the run before
    the digest, and the version before stays in use. Returns the folder of the new version.
    """
    version = versions.new_version(root)
    loaded = run_load(spark, ledger, payloads, f"{version}/load", as_of, loaded_at, days_back)
    write_table(staging.correct_payees(loaded, rules).select(*LEDGER_COLUMNS), f"{version}/ledger")
    corrected = spark.read.parquet(f"{version}/ledger")
    build_ledger_models(spark, corrected, rules, as_of, f"{version}/models")
    write_weekly_digest(corrected, as_of, f"{version}/weekly_digest", limit)
    versions.publish(spark, root, version)
    return version
