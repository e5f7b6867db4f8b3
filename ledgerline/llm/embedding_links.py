"""Near-duplicate embeddings: Euclidean hashing into buckets, then exact cosines.

Vectors are normalised, so a cosine of at least 0.9 is a distance of at most 0.447. A table
of the index projects them on random normal directions, shifts and quantises the results, and
takes all of a table's steps together as the bucket. The number of directions grows with the
logarithm of the number of vectors, so buckets don't; the number of tables follows from it so that a
pair just at the threshold is found with the stated recall, and closer pairs more surely.

Equal vectors are indexed once. A bucket with many vectors is dealt out in parts, and
every two of its parts meet in a task of their own. A pair counts in the first table that
brings it together, so nothing is gathered pair by pair.

Defined results: a vector that is null, empty or zero, or that holds a null or non-finite
component, or has no id, links with nothing; vectors of different length don't link; repeated rows are
vectors of their own; an empty table gives an empty result; extra columns are not carried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import component_roots, local_roots
from ledgerline.llm.storage import read, stored

STEP = 2.0
SEED = 7
#: Vectors of a bucket's part.
PART_ROWS = 1024


def step_chance(distance: float) -> float:
    """Chance that two points at a distance fall into one step of a random projection."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def index_size(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Directions per table and tables, for about five hundred unrelated vectors in a bucket."""
    directions = max(4, math.ceil(math.log(max(vectors, 2) / 500) / -math.log(step_chance(math.sqrt(2)))))
    found = step_chance(math.sqrt(2 - 2 * cosine)) ** directions
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - found))


def _units(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def bucket_hashes(vectors: np.ndarray, directions: int, tables: int) -> np.ndarray:
    """Bucket of every vector in every table, as one 64-bit number each."""
    random = np.random.default_rng(SEED)
    axes = random.standard_normal((vectors.shape[1], tables * directions))
    shifts = random.uniform(0, STEP, tables * directions)
    mix = random.integers(1, 1 << 62, directions) | 1
    steps = np.floor((_units(vectors) @ axes + shifts) / STEP).astype(np.int64)
    return (steps.reshape(len(vectors), tables, directions) * mix).sum(axis=2)


def _compare(cosine: float, tables: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for table, one, two, ids, copies, parts, hashes, vectors in batch.itertuples(index=False, name=None):
                ids, copies, parts = np.asarray(ids), np.asarray(copies), np.asarray(parts)
                units = _units(np.asarray(vectors, np.float64).reshape(len(ids), -1))
                hashes = np.asarray(hashes).reshape(len(ids), tables)
                left, right = np.flatnonzero(parts == one), np.flatnonzero(parts == two)
                i, j = np.nonzero(units[left] @ units[right].T >= cosine)
                i, j = left[i], right[j]
                new = (i < j) if one == two else np.ones(len(i), bool)
                new &= ~(hashes[i, :table] == hashes[j, :table]).any(axis=1)
                i, j = i[new], j[new]
                if not len(i):
                    continue
                linked = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                root, some = local_roots(i, j, len(ids)), linked > 0
                found.append(pd.DataFrame({"id": ids[some], "linked": linked[some].astype(np.int64),
                                           "to": ids[root[some]]}))
            if found:
                yield pd.concat(found)

    return links


def near_duplicates(vectors: DataFrame, id_col: str, vector_col: str, cosine: float = 0.9,
                    recall: float = 0.95) -> DataFrame:
    """`id`, `n_links`, `component_id` of every vector."""
    vector = F.col(vector_col)
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
                                             & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable & F.col(id_col).isNotNull(), vector).alias("vector"))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")), "embedding-vectors")
    directions, tables = index_size(distinct.count(), cosine, recall)

    @F.pandas_udf("array<long>")
    def hashes_of(series: pd.Series) -> pd.Series:
        sizes, out = series.map(len), pd.Series([None] * len(series), dtype=object)
        for size in sizes.unique():
            at = np.flatnonzero(sizes == size)
            block = np.stack(series.iloc[at].to_list()).astype(np.float64)
            for place, row in zip(at, bucket_hashes(block, directions, tables), strict=True):
                out.iat[place] = row
        return out

    entries = distinct.withColumn("hashes", hashes_of("vector")).select(
        "*", F.size("vector").alias("width"), F.posexplode("hashes").alias("table", "bucket"))
    key = ["table", "width", "bucket"]
    crowded = distinct.select(F.size("vector").alias("width"), F.posexplode(hashes_of("vector")).alias(
        "table", "bucket")).groupBy(*key).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("first_id"), "parts")
    dealt = entries.join(crowded, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        *key, "first_id", "copies", "hashes", "vector", part.alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    meetings = dealt.groupBy(*key, F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")).agg(
        F.collect_list("first_id").alias("ids"), F.collect_list("copies").alias("copies"),
        F.collect_list("part").alias("parts"), F.flatten(F.collect_list("hashes")).alias("hashes"),
        F.flatten(F.collect_list("vector")).alias("vectors")).where(F.size("ids") > 1)
    links = stored(meetings.drop("width", "bucket").mapInPandas(
        _compare(cosine, tables), "id long, linked long, to long"), "embedding-links")

    counts = links.groupBy("id").agg(F.sum("linked").alias("linked")).withColumnRenamed("id", "first_id")
    roots = component_roots(links, "id", "to").withColumnRenamed("node", "first_id")
    of_vector = distinct.join(counts, "first_id", "left").join(roots, "first_id", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first_id").alias("component_id"))
    return rows.join(of_vector, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    found = near_duplicates(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
