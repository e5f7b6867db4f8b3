"""Row order within a series without sorting a whole series in one task.

A series (a payee's bills, a category's purchases) is ordered by ``(date, id)``.
A plain ``Window.partitionBy(series).orderBy(date, id)`` sends every row of a
series to one task, so a series holding a third of the data would be sorted by a
single task. Here the ordering is decomposed:

1. rows are counted per (series, date) -- a partial aggregation;
2. a window over that per-day table, whose size per series is bounded by the
   number of calendar days, gives each day's offset within the series;
3. within one day, rows are numbered by id.

The position of a row is ``offset + number``; looking ``k`` rows back is then
an equi-join on ``(series, position - k)``, which hashes on position and
spreads a hot series over every task. NULL dates sort after all real dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import LAST_DATE

SORT_DATE = "__sort_date"
POSITION = "__position"


def _sort_date(date: Column) -> Column:
    return F.coalesce(date, F.lit(LAST_DATE))


def with_positions(df: DataFrame, series: list[str], date: str = "date",
                   tiebreak: str = "id") -> DataFrame:
    """Adds ``__position``: 1-based rank of each row in its series by (date, tiebreak)."""
    dated = df.withColumn(SORT_DATE, _sort_date(F.col(date)))
    per_day = dated.groupBy(*series, SORT_DATE).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*series).orderBy(SORT_DATE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_day.select(*series, SORT_DATE,
                             F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    within_day = Window.partitionBy(*series, SORT_DATE).orderBy(F.col(tiebreak).asc())
    numbered = dated.withColumn("__k", F.row_number().over(within_day))
    return (join_null_safe(numbered, offsets, [*series, SORT_DATE])
            .withColumn(POSITION, F.col("__offset") + F.col("__k"))
            .drop("__offset", "__k", SORT_DATE))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def lag_rows(positioned: DataFrame, series: list[str], values: dict[str, str],
             k: int) -> DataFrame:
    """Adds columns holding ``values`` of the row ``k`` places earlier in the series.

    ``values`` maps a source column to the name of the new column. A row with
    fewer than k predecessors gets NULLs.
    """
    earlier = positioned.select(
        *[F.col(s).alias(f"__s_{i}") for i, s in enumerate(series)],
        (F.col(POSITION) + F.lit(k)).alias("__target"),
        *[F.col(src).alias(dst) for src, dst in values.items()])
    cond = [positioned[s].eqNullSafe(earlier[f"__s_{i}"]) for i, s in enumerate(series)]
    cond.append(positioned[POSITION] == earlier["__target"])
    joined = positioned.join(earlier, cond, "left")
    return joined.drop(*[f"__s_{i}" for i in range(len(series))], "__target")


def previous_dates(df: DataFrame, series: list[str], date: str = "date",
                   tiebreak: str = "id") -> DataFrame:
    """Adds ``last_date``: the date of the previous row of the series by (date, tiebreak).

    Only the first row of a day looks back to the previous day that has rows;
    later rows of the same day have that day as their previous date. Works on a
    per-day table (bounded by the calendar) and one join, so no task ever holds
    a whole series. Rows need a non-null date.
    """
    per_day = df.groupBy(*series, date).agg(F.min(tiebreak).alias("__first_id"))
    w = Window.partitionBy(*series).orderBy(date)
    days = per_day.withColumn("__prev_day", F.lag(date).over(w))
    joined = join_null_safe(df, days, [*series, date])
    last = F.when(F.col(tiebreak) == F.col("__first_id"), F.col("__prev_day")) \
        .otherwise(F.col(date))
    return joined.withColumn("last_date", last).drop("__first_id", "__prev_day")
