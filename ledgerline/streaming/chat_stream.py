"""Normalising chat events as they arrive.

The event log is read as a file stream with an explicit schema. Normalisation is
stateless; redeliveries are dropped by streaming deduplication on ``event_id``,
whose state (one key per kept event, in the RocksDB state store) lives in the
checkpoint, so a redelivery in a later micro-batch or after a restart is still
recognised. No watermark bounds that state, because events may arrive days late
and none may be lost. The file sink's commit log makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.chat import normalize_chat_events


def run_chat_stream(spark: SparkSession, events: DataFrame, out_path: str,
                    checkpoint: str) -> None:
    """Append newly kept events to ``out_path``; process what has arrived, then stop."""
    query = (normalize_chat_events(events).writeStream
             .format("parquet")
             .option("path", out_path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
