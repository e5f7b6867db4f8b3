"""Reading and writing ledger tables in a relational database over JDBC.

Reads are split into parallel range queries on the ledger's ``date`` column, so
a large table is fetched by many tasks instead of one connection. Writes use
batched inserts from every partition. The database's JDBC driver must be on the
cluster's class path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              lower: dt.date | None = None, upper: dt.date | None = None,
              partitions: int = 64) -> DataFrame:
    """A table read in ``partitions`` date ranges between ``lower`` and ``upper``.

    Without bounds the table is read by a single query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", "date")
                  .option("lowerBound", lower.isoformat())
                  .option("upperBound", upper.isoformat())
                  .option("numPartitions", str(partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Insert the rows of ``df`` into ``table`` in batches from every partition."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
