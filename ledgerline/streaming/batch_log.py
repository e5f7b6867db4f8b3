"""Folders of micro-batches, and a log of those that are complete.

A job writes one folder per micro-batch and then enters the batch in its own log, an empty file per
batch. Batches are numbered without gaps, so a missing one is an error and never read as no data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def batch_folder(parent: str, batch_id: int) -> str:
    return f"{parent}/batch={batch_id:010d}"


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def log_finished(spark: SparkSession, root: str, batch_id: int) -> None:
    hadoop_path, fs = _fs(spark, root)
    fs.createNewFile(hadoop_path(f"{root}/finished/{batch_id:010d}"))


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the complete batches in order; raises an error where one is missing."""
    hadoop_path, fs = _fs(spark, root)
    log = hadoop_path(f"{root}/finished")
    if not fs.exists(log):
        return []
    ids = sorted(int(s.getPath().getName()) for s in fs.listStatus(log) if s.getPath().getName().isdigit())
    missing = sorted(set(range(ids[0], ids[-1])) - set(ids)) if ids else []
    if missing:
        raise FileNotFoundError(f"{root} has no record of its micro-batches {missing[:10]}")
    return ids


def finished_folders(spark: SparkSession, root: str, kind: str, before: int | None = None) -> list[str]:
    """The folders that complete batches (those before ``before``) wrote under ``<root>/<kind>``."""
    return [batch_folder(f"{root}/{kind}", n) for n in finished_batches(spark, root) if before is None or n < before]
