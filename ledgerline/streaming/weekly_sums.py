"""The weekly spend report kept current from stored partial sums, as payloads land.

The spending of the first ledger is stored once: its sums per budget, week and payee, and where each
transaction counts. A micro-batch then takes the old versions of its transactions out of the sums and
puts the new ones in, and stores the difference. Old versions are found by id, in the change log or
among the stored places of the first ledger. The report reads the sums, never the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.rules import Rules
from ledgerline.operators import reports
from ledgerline.operators.history import signed_changes
from ledgerline.operators.models import spend
from ledgerline.plans.ledger_models import transactions
from ledgerline.streaming.batch_log import batch_folder, finished_batches, finished_folders, log_finished
from ledgerline.streaming.ledger_stream import (change_path, has_provenance, latest_changes,
                                                logged_changes, newer_than)

KEYS = ["budget_id", "first_day_of_week", "payee_name"]


def counted_spend(rows: DataFrame, rules: Rules) -> DataFrame:
    """Where and how much each ledger row counts in the weekly report; other rows have none."""
    return reports.dated(spend(transactions(rows, rules))).select("id", *KEYS, "amount_spent")


def effective_changes(spark: SparkSession, root: str, initial: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
    """Changes of a micro-batch that are later than what is known of their ids, and the latest earlier changes."""
    changes = spark.read.parquet(change_path(root, batch_id))
    log, earlier = logged_changes(spark, root, before=batch_id), None
    if has_provenance(initial):
        changes = newer_than(changes, initial)
    if log is not None:
        earlier = latest_changes(log.join(changes.select("id"), "id", "left_semi"))
        changes = newer_than(changes, earlier)
        if has_provenance(initial):
            earlier = newer_than(earlier, initial)
    return changes, earlier


def weekly_report_writer(spark: SparkSession, root: str, initial: DataFrame, rules: Rules,
                         report_root: str) -> Callable[[int], None]:
    """After each micro-batch, store its change of the sums and the refreshed report."""
    places, first_sums = f"{report_root}/first_places", f"{report_root}/first_sums"

    def write(batch_id: int) -> None:
        if not [n for n in finished_batches(spark, report_root) if n < batch_id]:
            counted_spend(initial, rules).write.mode("overwrite").parquet(places)
            first = spark.read.parquet(places)
            signed_changes(first.limit(0), first, KEYS).write.mode("overwrite").parquet(first_sums)
        changes, earlier = effective_changes(spark, root, initial, batch_id)
        old = spark.read.parquet(places).join(changes.select("id"), "id", "left_semi")
        if earlier is not None:
            replaced = earlier.join(changes.select("id"), "id", "left_semi")
            old = old.join(earlier.select("id"), "id", "left_anti").unionByName(counted_spend(replaced, rules))
        signed_changes(old, counted_spend(changes, rules), KEYS).write.mode("overwrite").parquet(
            batch_folder(f"{report_root}/sums", batch_id))
        sums = spark.read.parquet(first_sums, *finished_folders(spark, report_root, "sums", before=batch_id),
                                  batch_folder(f"{report_root}/sums", batch_id))
        reports.weekly_report_from_sums(sums).write.mode("overwrite").parquet(
            batch_folder(f"{report_root}/reports", batch_id))
        log_finished(spark, report_root, batch_id)

    return write


def latest_report(spark: SparkSession, report_root: str) -> DataFrame | None:
    """The report as of the last complete micro-batch."""
    folders = finished_folders(spark, report_root, "reports")
    return spark.read.parquet(folders[-1]) if folders else None
