"""Table access and lineage cuts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def row_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart where ids are null or repeat; rows alike in id and text are one document."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later stages then start from files every executor can read, so a lost executor
    costs a re-read and not a recomputation.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
