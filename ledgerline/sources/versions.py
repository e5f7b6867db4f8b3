"""Tables with versions: complete folders, and a log that says which one is current.

A new version is written to a folder of its own and then published by one empty file, whose name holds
the next number and the folder. Readers see the old version until that file exists and the new one from
then on. Nothing is moved or deleted, so this also holds on object storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(root: str) -> str:
    """A folder for the next version; it counts once it is published."""
    return f"{root}/versions/{uuid.uuid4().hex[:12]}"


def _published(spark: SparkSession, root: str) -> list[str]:
    hadoop_path, fs = _fs(spark, root)
    log = hadoop_path(f"{root}/published")
    return sorted(s.getPath().getName() for s in fs.listStatus(log)) if fs.exists(log) else []


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make a complete version the current one."""
    names = _published(spark, root)
    number = int(names[-1].split("-")[0]) + 1 if names else 0
    hadoop_path, fs = _fs(spark, root)
    if not fs.createNewFile(hadoop_path(f"{root}/published/{number:08d}-{version.rsplit('/', 1)[1]}")):
        raise FileExistsError(f"another run has published version {number} of {root}")


def current_version(spark: SparkSession, root: str) -> str:
    names = _published(spark, root)
    if not names:
        raise FileNotFoundError(f"{root} has no published version")
    return f"{root}/versions/{names[-1].split('-')[1]}"


def store_version(df: DataFrame, root: str) -> None:
    """Write a table and make it the current version; ``df`` may read the version before."""
    version = new_version(root)
    df.write.parquet(version)
    publish(df.sparkSession, root, version)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, root))
