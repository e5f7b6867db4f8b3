"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task ships at most k rows per group: a hot group costs no more to shuffle than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 1,
                  rank_column: str | None = None) -> DataFrame:
    """The first k rows of each group by ``order``; ``order`` must be a total order."""
    rn = "__rank" if rank_column is None else rank_column
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= k)
    return ranked if rank_column else ranked.drop(rn)
