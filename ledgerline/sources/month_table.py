"""Tables stored by calendar month, one folder per month, and kept up in place.

A change rewrites the months that it touches and no others: dynamic partition overwrite swaps in the
new files of those months when all of them are written. Rows within a month are sorted by date, so a
date range skips most of a file. Rows without a date have a folder of their own. The months of a table
are few, whatever its size, so lists of them may pass through the driver.

Stored rows lie together by month already, so a rewrite leaves them in the tasks that read them: only
ids and new rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import year_month
from ledgerline.session import run_dir

MONTH = "year_month"
#: Folder value of rows without a date.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
#: Replaced ids that one rewrite sends to every task; more are dealt with in several rewrites, month by month.
MAX_REPLACED = 500_000
#: Files a month, on average, from which on a rewrite puts the rows of each month together again.
MANY_FILES = 16


def by_month(rows: DataFrame) -> DataFrame:
    """The rows with their month, where they don't carry it already."""
    return rows if MONTH in rows.columns else rows.withColumn(MONTH, year_month(F.col("date")))


def _together(rows: DataFrame) -> DataFrame:
    # Adaptive execution deals a large month to several tasks, and small ones to one.
    return rows.hint("rebalance", MONTH)


def _write(rows: DataFrame, path: str) -> None:
    (rows.sortWithinPartitions(MONTH, "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))
    rows.sparkSession.catalog.refreshByPath(path)


def store_by_month(rows: DataFrame, path: str, in_place: bool = False) -> T.StructType:
    """Store a new table; returns the schema to read it with.

    ``in_place`` is for rows read from a table that is stored by month: they aren't shuffled.
    """
    rows = by_month(rows)
    _write(rows if in_place else _together(rows), path)
    return rows.schema


def in_months(months: list[str | None]) -> Column:
    named = F.col(MONTH).isin([m for m in months if m is not None])
    return named | F.col(MONTH).isNull() if None in months else named


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table; conditions on ``year_month`` keep other folders from being read."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _empty(spark: SparkSession, path: str, schema: T.StructType, months: list[str | None]) -> None:
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != MONTH]))
    for month in months:
        nothing.write.mode("overwrite").parquet(f"{path}/{MONTH}={month or NO_MONTH}")
    spark.catalog.refreshByPath(path)


def _months(rows: DataFrame) -> set[str | None]:
    return {r[MONTH] for r in rows.select(MONTH).distinct().collect()}


def rewrite_months(spark: SparkSession, path: str, schema: T.StructType, months: list[str | None],
                   rows: DataFrame) -> None:
    """Let the months of a list hold ``rows``, which come from another table stored by month."""
    rows = by_month(rows).select(*schema.names).filter(in_months(months))
    emptied = set(months) - _months(rows)
    _write(rows, path)
    _empty(spark, path, schema, sorted(emptied, key=str))


def rewrites(replaced: dict[str | None, int]) -> list[list[str | None]]:
    """The months in lists that replace up to MAX_REPLACED ids each, or hold a single month."""
    lists: list[list[str | None]] = []
    held = 0
    for month in sorted(replaced, key=str):
        held += replaced[month]
        if not lists or held > MAX_REPLACED:
            lists.append([])
            held = replaced[month]
        lists[-1].append(month)
    return lists


def replace_rows(spark: SparkSession, path: str, schema: T.StructType, ids: DataFrame, fresh: DataFrame) -> None:
    """Take the rows of ``ids`` out of the stored table and put ``fresh`` in, month by month.

    ``ids`` holds every changed id once, also those that have no row any more. Running it again changes nothing.
    """
    stored, fresh = read_months(spark, path, schema), by_month(fresh).select(*schema.names)
    found = f"{run_dir(spark, 'replaced')}/ids"
    stored.select("id", MONTH).join(ids.select("id"), "id", "left_semi").write.parquet(found)
    # As text, also where no id was found: a month is text, and may be missing.
    gone = spark.read.schema(stored.select("id", MONTH).schema).parquet(found)
    replaced = {r[MONTH]: r["count"] for r in gone.groupBy(MONTH).count().collect()}
    rows = {r[MONTH]: r["count"] for r in stored.groupBy(MONTH).count().collect()} if replaced else {}
    gaining = _months(fresh)
    scattered = len(stored.inputFiles()) > MANY_FILES * max(len(rows), 1)
    for months in rewrites({month: 0 for month in gaining} | replaced):
        here = in_months(months)
        out = gone.filter(here).select("id")
        if sum(replaced.get(month, 0) for month in months) <= MAX_REPLACED:
            out = F.broadcast(out)
        kept = read_months(spark, path, schema).filter(here).join(out, "id", "left_anti").select(*schema.names)
        new = fresh.filter(here)
        _write(_together(kept.unionByName(new)) if scattered else kept.unionByName(_together(new)), path)
    _empty(spark, path, schema, [m for m, n in replaced.items() if n == rows[m] and m not in gaining])
