"""Calendar age in months agrees with DuckDB's ``age`` over random date pairs."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import calendar_age_months


def test_calendar_age_matches_duckdb_age(spark):
    rnd = random.Random(21)
    start = dt.date(2019, 1, 1)
    pairs = []
    for _ in range(400):
        lo = start + dt.timedelta(days=rnd.randint(0, 2500))
        hi = lo + dt.timedelta(days=rnd.choice([0, 1, 27, 28, 29, 30, 31, rnd.randint(0, 800)]))
        pairs.append((lo, hi))
    pairs += [(dt.date(2025, 1, 31), dt.date(2025, 2, 28)), (dt.date(2024, 1, 31), dt.date(2024, 2, 29)),
              (dt.date(2025, 1, 31), dt.date(2025, 3, 1)), (dt.date(2024, 2, 29), dt.date(2025, 2, 28))]
    df = spark.createDataFrame(pairs, "lo date, hi date")
    got = {(r["lo"], r["hi"]): r["m"] for r in
           df.select("lo", "hi", calendar_age_months(F.col("lo"), F.col("hi")).alias("m")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE p (lo DATE, hi DATE)")
    con.executemany("INSERT INTO p VALUES (?, ?)", pairs)
    rows = con.execute("""
        SELECT lo, hi, 12 * date_part('year', age(hi, lo)) + date_part('month', age(hi, lo))
               + date_part('day', age(hi, lo)) / 30.4375
        FROM p""").fetchall()
    for lo, hi, months in rows:
        assert got[(lo, hi)] == pytest.approx(months, abs=1e-9), (lo, hi)
