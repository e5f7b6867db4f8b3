"""Caller patterns behave as case-insensitive SQL LIKE over the whole value.

Random names and patterns (made up for the test) are matched by the compiled
Spark expressions and by a plain-Python LIKE; the first-match replacement must
agree too.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerline.functions.rules import first_replacement, matches_any

ALPHABET = ["a", "B", "c", "%", "_", "\\", "'", "’", " ", "é", "Z", "*"]


def like(value: str | None, pattern: str) -> bool:
    if value is None:
        return False
    regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                    for ch in pattern.lower())
    return re.fullmatch(regex, value.lower(), flags=re.DOTALL) is not None


def random_text(rnd: random.Random, n: int) -> str:
    return "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, n)))


def test_patterns_match_like_python(spark):
    rnd = random.Random(11)
    patterns = [random_text(rnd, 5) for _ in range(6)] + ["%", "a%", "%c", "_"]
    names = [random_text(rnd, 7) for _ in range(300)] + [None, ""]
    rules = [(p, f"R{i}") for i, p in enumerate(patterns)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    name = F.col("name")
    got = df.select("name", *[matches_any(name, [p]).alias(f"m{i}") for i, p in enumerate(patterns)],
                    first_replacement(name, rules).alias("fixed")).collect()
    for row in got:
        value = row["name"]
        for i, p in enumerate(patterns):
            assert row[f"m{i}"] == like(value, p), (value, p)
        expected = next((rep for p, rep in rules if like(value, p)), value)
        assert row["fixed"] == expected, value
