"""Daily CSV archive: one folder per budget and day, ``budget_id=/year=/month=/day=``.

Each export overwrites the folders of the days in its window with the rows it
has for them. Exactly the day folders that receive rows are replaced; a folder of
the window that still holds rows but gets none any more is overwritten with a header
alone, so its stale rows are gone. Days outside the window are never touched. ``repair_archive`` finds the folders that edits older than
the window have made wrong, and rewrites those. The header is the sorted list of the
transaction field names; partition values are zero-padded text. Folder lists stay in
Spark tables: a job's work on the driver doesn't grow with budgets or days.

An archive has very many small folders. On a disk, tasks put each folder's one file
straight in its place, since Spark's writer starts a process for every folder and file
that it makes there and moves them one by one at the end. Spark's writer serves all
other stores, and folders with files that this module didn't write.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import as_date
from ledgerline.operators.ingest import json_value
from ledgerline.schema import TRANSACTION_FIELDS
from ledgerline.session import run_dir

PARTITIONS = ["budget_id", "year", "month", "day"]
HEADER = sorted(TRANSACTION_FIELDS)
READ_BACK = ["budget_id", "year", "month", "day", "id", "date", "amount", "cleared",
             "deleted", "payee_name", "category_name", "memo"]
#: The file of a day folder that a task has written itself.
DAY_FILE = "part-day.csv"
KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_rows(state: DataFrame) -> DataFrame:
    date = F.col("date")
    return state.select(
        # An empty budget has the same folder as a missing one.
        F.nullif("budget_id", F.lit("")).alias("budget_id"),
        F.date_format(date, "yyyy").alias("year"),
        F.date_format(date, "MM").alias("month"),
        F.date_format(date, "dd").alias("day"),
        *HEADER)


def folder_date() -> Column:
    return F.make_date(*[F.col(c).cast("int") for c in ("year", "month", "day")])


def _on_disk(spark: SparkSession, path: str) -> str | None:
    """The path by which tasks can open a folder themselves; None if it isn't on a disk."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _in_folders(rows: DataFrame, folders: DataFrame) -> DataFrame:
    """The rows that fall in the day folders of a list."""
    listed = folders.select(*[F.col(c).alias(f"listed_{c}") for c in PARTITIONS])
    return rows.join(listed, [F.col(c).eqNullSafe(F.col(f"listed_{c}")) for c in PARTITIONS], "left_semi")


def _write_in_place(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite day folders with a header and their lines; returns the folders left to Spark's writer.

    ``lines`` has the partition columns and ``line``, which is null where a folder gets the header alone.
    A file appears whole or not at all, and a task that runs again writes the same files again.
    """
    spark = lines.sparkSession
    root = _on_disk(spark, path)
    if root is None:
        return lines.select(*PARTITIONS).distinct()

    def folder_name(column: str, value: str | None) -> str:
        # As Spark names partition folders.
        text = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "")
        return f"{column}={text or '__HIVE_DEFAULT_PARTITION__'}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for day, of_day in groupby(rows, key=lambda row: row[:-1]):
            folder = os.path.join(root, *map(folder_name, PARTITIONS, day))
            os.makedirs(folder, exist_ok=True)
            if set(os.listdir(folder)) - {DAY_FILE}:
                yield pa.RecordBatch.from_pydict({c: pa.array([v], pa.string()) for c, v in zip(PARTITIONS, day, strict=True)})
                continue
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with open(unfinished, "wb") as file:
                file.write(f"{','.join(HEADER)}\n".encode())
                file.writelines(row[-1] + b"\n" for row in of_day if row[-1] is not None)
            os.replace(unfinished, f"{folder}/{DAY_FILE}")

    os.makedirs(root, exist_ok=True)
    left = f"{run_dir(spark, 'day-folders')}/left"
    (lines.select(*PARTITIONS, "line").repartition(*PARTITIONS).sortWithinPartitions(*PARTITIONS)
     .mapInArrow(write, ", ".join(f"{c} string" for c in PARTITIONS)).write.parquet(left))
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(left)


def write_day_folders(rows: DataFrame, path: str) -> None:
    """Overwrite the day folders that ``rows`` (from ``csv_rows``) fall in, and no others."""
    line = F.to_csv(F.struct(*HEADER), KEEP_SPACE).cast("binary")
    left = _write_in_place(rows.select(*PARTITIONS, line.alias("line")), path)
    if not left.isEmpty():
        swap_day_folders(_in_folders(rows, left), path)


def swap_day_folders(rows: DataFrame, path: str) -> None:
    """``write_day_folders`` for any store and whatever files the folders hold, by Spark's writer."""
    # One file per day folder: rows are rebalanced by the partition columns, and
    # adaptive execution splits a hot budget-day over several tasks.
    (rows.hint("rebalance", *PARTITIONS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).options(**KEEP_SPACE).partitionBy(*PARTITIONS).csv(path))


def empty_day_folders(folders: DataFrame, path: str) -> None:
    """Overwrite each day folder of a list with the header line alone."""
    left = _write_in_place(folders.select(*PARTITIONS, F.lit(None).cast("binary").alias("line")), path)
    if not left.isEmpty():
        (left.select(F.lit(",".join(HEADER)).alias("value"), *PARTITIONS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).text(path))


def _from_path(column: str) -> Column:
    """A partition column's value, from the names of the folders that a file lies in."""
    names = "".join(f"/{c}=([^/]*)" for c in PARTITIONS) + "/[^/]*$"
    value = F.regexp_extract("_metadata.file_path", names, PARTITIONS.index(column) + 1)
    # Spark escapes a value in its folder's name, and that name in the path.
    for _ in range(2):
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.when(~value.isin("", "__HIVE_DEFAULT_PARTITION__"), value).alias(column)


def read_folders(spark: SparkSession, path: str) -> DataFrame:
    """All archived rows, every field as text.

    Spark's own discovery of partitions takes time that grows with the square of the number of folders.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in HEADER])
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("recursiveFileLookup", True).csv(path).select(*HEADER, *[_from_path(c) for c in PARTITIONS]))


def read_archive(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The archived rows of a range of days, every field as text; only the folders of those days are read."""
    return read_folders(spark, path).filter(folder_date().between(F.lit(first), F.lit(last)))


def export_daily_csv(spark: SparkSession, state: DataFrame, path: str, as_of,
                     days_back: int = 14) -> None:
    """Overwrite the window's day folders under ``path`` with ``state``'s rows.

    ``state`` holds one row per transaction with its latest fields and budget.
    """
    last = as_date(as_of)
    first = last - dt.timedelta(days=days_back)
    # The window's rows feed both the write and the search for folders to empty.
    rows = (csv_rows(state.filter(F.col("date").between(F.lit(first), F.lit(last))))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_day_folders(rows, path)
        held = read_archive(spark, path, first, last).select(*PARTITIONS, F.lit(0).alias("fresh"))
        folders = held.unionByName(rows.select(*PARTITIONS, F.lit(1).alias("fresh"))).groupBy(*PARTITIONS)
        empty_day_folders(folders.agg(F.max("fresh").alias("fresh")).filter("fresh = 0"), path)
    finally:
        rows.unpersist()


def _comparable(field: str) -> Column:
    """A field's text as the archive gives it back: missing and empty are one, JSON counts by value."""
    text = F.coalesce(F.col(field).cast("string"), F.lit(""))
    return (F.coalesce(json_value(text), text) if field == "subtransactions" else text).alias(field)


def stale_folders(archived: DataFrame, current: DataFrame) -> DataFrame:
    """Day folders whose archived rows differ from the current ones, with the rows before, after and in both.

    Both inputs have the columns of ``csv_rows``. Rows are counted by their whole content, so equal rows
    meet whatever their order, and a large folder is spread over tasks by its rows.
    """
    def counted(rows: DataFrame, before: int) -> DataFrame:
        return rows.select(*PARTITIONS, *[_comparable(f) for f in HEADER],
                           F.lit(before).alias("before"), F.lit(1 - before).alias("after"))

    per_row = (counted(archived, 1).unionByName(counted(current, 0)).groupBy(*PARTITIONS, *HEADER)
               .agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    return (per_row.groupBy(*PARTITIONS)
            .agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"),
                 F.sum(F.least("before", "after")).alias("n_kept"))
            .filter("n_kept < n_before OR n_kept < n_after"))


def repair_archive(spark: SparkSession, state: DataFrame, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rewrite the day folders from ``first`` to ``last`` that don't hold the current state, and list them.

    ``state`` is as for the export. A folder or archive that is missing counts as empty; files of folders that
    were right stay as they are. Returns budget_id, day, n_before, n_after and n_kept per rewritten folder.
    The list and the new rows are stored before anything is rewritten, and the archive is not read again.
    """
    work = run_dir(spark, "archive-repair")
    current = csv_rows(state.filter(F.col("date").between(F.lit(first), F.lit(last))))
    current.write.parquet(f"{work}/current")
    current = spark.read.parquet(f"{work}/current")
    # Writing no rows changes nothing, but makes the archive's root where there is none yet.
    write_day_folders(current.limit(0), path)
    stale_folders(read_archive(spark, path, first, last), current).write.parquet(f"{work}/stale")
    stale = spark.read.parquet(f"{work}/stale")
    write_day_folders(_in_folders(current, stale), path)
    empty_day_folders(stale.filter("n_after = 0"), path)
    return stale.select("budget_id", folder_date().alias("day"), "n_before", "n_after", "n_kept")


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exported rows as text, partition values kept zero-padded."""
    return read_folders(spark, path).select(*READ_BACK)
