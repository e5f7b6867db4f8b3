"""Applying landed payloads to the ledger as a stream.

Each micro-batch of landed payload rows is validated and reduced to one winner
per id (last by ``fetched_at``, ``payload_id``, ``position``), restricted to
records dated on or after the payload's own fetch date minus the lookback. The
winners, with that order as their provenance, are appended to a change log as
one folder per micro-batch, ``<root>/changes/batch=<id>``. A replayed batch
rewrites its own folder from the same input, so together with the checkpoint a
restart neither loses nor repeats a batch, and each batch's work is
proportional to the batch, not to the ledger.

The current ledger is the initial ledger with, for every id in the log, the
change with the latest provenance: one aggregation over the log and one
anti-join plus union with the base. Taking the latest provenance makes the
result independent of arrival order, batch sizes and repeated landings, and an
old payload arriving late never overwrites newer data. ``compact`` folds the
log into a new base table when the log has grown.

Invalid bodies and records that can't be applied go to ``<root>/quarantine``, one
folder per micro-batch, written from the same parsed items.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date
from ledgerline.operators import ingest
from ledgerline.schema import LEDGER_COLUMNS
from ledgerline.sources import envelopes
from ledgerline.streaming.batch_log import batch_folder, finished_folders, log_finished

PROVENANCE = ["src_fetched_at", "src_payload_id", "src_position"]


def change_path(root: str, batch_id: int) -> str:
    return batch_folder(f"{root}/changes", batch_id)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected bodies and records of all micro-batches; a payload that landed again counts once."""
    folders = finished_folders(spark, root, "quarantine")
    if not folders:
        raise FileNotFoundError(f"no micro-batch has written to {root}/quarantine")
    return spark.read.parquet(*folders).dropDuplicates(["payload_id", "position"])


def batch_winners(items: DataFrame, applied_at: dt.datetime, days_back: int = 14) -> DataFrame:
    """Per id, the last applicable record of these parsed items within each payload's window."""
    records = envelopes.applicable(envelopes.conform_raw(envelopes.envelope_records(items), applied_at))
    in_window = records.filter(
        F.col("date") >= F.date_sub(utc_date(F.col("fetched_at")), days_back))
    winners = ingest.latest_records(in_window)
    return winners.select(*LEDGER_COLUMNS,
                          F.col("fetched_at").alias("src_fetched_at"),
                          F.col("payload_id").alias("src_payload_id"),
                          F.col("position").alias("src_position"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per id with its provenance: the change with the latest one."""
    row = F.struct(*[F.col(c) for c in [*LEDGER_COLUMNS, *PROVENANCE] if c != "id"])
    return changes.groupBy("id").agg(F.max_by(row, F.struct(*PROVENANCE)).alias("__c")).select("id", "__c.*")


def logged_changes(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The change log of all complete micro-batches (before ``before``); None if there are none."""
    folders = finished_folders(spark, root, "changes", before)
    return spark.read.parquet(*folders) if folders else None


def newer_than(changes: DataFrame, known: DataFrame) -> DataFrame:
    """Changes whose provenance is later than that of the known row of their id, if it has one."""
    then = known.select("id", F.struct(*PROVENANCE).alias("__then")).filter(F.col(PROVENANCE[0]).isNotNull())
    return (changes.join(then, "id", "left")
            .filter(F.col("__then").isNull() | (F.struct(*PROVENANCE) > F.col("__then"))).drop("__then"))


def has_provenance(base: DataFrame) -> bool:
    """Whether the table is a compacted log: it still knows which payload each change came from."""
    return set(PROVENANCE) <= set(base.columns)


def _merged(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    """The initial table with every logged change applied, and the provenance of changed rows."""
    columns = [*LEDGER_COLUMNS, *PROVENANCE]
    changes = logged_changes(spark, root)
    if has_provenance(initial):
        base = initial.select(*columns)
    else:
        base = initial.select(*LEDGER_COLUMNS, F.lit(None).cast("timestamp").alias(PROVENANCE[0]),
                              F.lit(None).cast("long").alias(PROVENANCE[1]), F.lit(None).cast("int").alias(PROVENANCE[2]))
    if changes is None:
        return base
    latest = latest_changes(changes).select(*columns)
    if has_provenance(initial):
        latest = newer_than(latest, base)
    return base.join(latest.select("id"), "id", "left_anti").select(*columns).unionByName(latest)


def current_ledger(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    """The initial ledger with every logged change applied."""
    return _merged(spark, root, initial).select(*LEDGER_COLUMNS)


def compact(spark: SparkSession, root: str, initial: DataFrame, out_path: str) -> None:
    """Write the current ledger as a new base table (start a new log against it).

    The base keeps the provenance of its rows, so a payload older than a folded change still
    doesn't overwrite it.
    """
    _merged(spark, root, initial).write.mode("overwrite").parquet(out_path)


def apply_payload_batches(spark: SparkSession, root: str, days_back: int = 14,
                          after_write: Callable[[int], None] | None = None):
    """A ``foreachBatch`` function that logs each micro-batch's winners and rejected items."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        applied_at = dt.datetime.now(dt.timezone.utc)
        items = envelopes.parse_items(batch).persist()
        try:
            envelopes.rejected_items(items).write.mode("overwrite").parquet(
                batch_folder(f"{root}/quarantine", batch_id))
            batch_winners(items, applied_at, days_back).write.mode("overwrite").parquet(
                change_path(root, batch_id))
        finally:
            items.unpersist()
        log_finished(spark, root, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return apply


def run_payload_stream(spark: SparkSession, payloads: DataFrame, root: str,
                       checkpoint: str, days_back: int = 14,
                       after_write: Callable[[int], None] | None = None) -> None:
    """Process everything landed so far, then stop (``availableNow``)."""
    query = (payloads.writeStream
             .foreachBatch(apply_payload_batches(spark, root, days_back, after_write))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
