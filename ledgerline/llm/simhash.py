"""SimHash near-duplicates: whole-text fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; each is the majority of that bit over the XXH64 hashes of
all word shingles. Distinct fingerprints are laid out in tiles by the number of set
bits in each 16-bit quarter. Flipping one bit changes one of these counts by one, so
tiles whose counts differ by more than the radius in total hold no pair and are never
brought together. The remaining tile pairs are compared in full with numpy.

Defined results: a null or blank text has fingerprint zero and links like any other;
repeated rows keep their rows; an empty table gives an empty result; extra columns are
not carried, so their names cannot clash.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import component_roots, local_roots
from ledgerline.llm.storage import read, row_key, stored

SEED = 42
TILE_ROWS = 2048
QUARTERS = 4


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of one text as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in
                       zip(*(words[k:] for k in range(width)), strict=False)], np.uint64)
    return int.from_bytes(np.packbits(2 * _ones(hashes) > len(hashes)).tobytes(), "big")


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, highest bit first.

    One mask takes every eighth bit into a byte of its own; 255 such words add up
    without a carry from one byte into the next.
    """
    lanes = np.uint64(0x0101010101010101)
    starts = np.arange(0, len(hashes), 255)
    ones = np.empty((8, 8), np.int64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, starts)
        ones[:, 7 - shift] = sums.astype(">u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return ones.ravel()


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """`id`, `fp` (signed 64-bit) of every row."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of_texts(F.col(text_col)).alias("fp"))


def _quarter_counts() -> list:
    return [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(0xFFFF)))
            for q in range(QUARTERS)]


def _near_steps(radius: int) -> list[tuple[int, int]]:
    """Differences between the packed count keys of tiles that may hold a pair, one of
    each two mirrored ones. A step below zero or above 16 gives a key that no tile has."""
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    return [sum(d << (8 * q) for q, d in enumerate(s)) for s in steps]


def tiles(distinct: DataFrame) -> DataFrame:
    """`key`, `part`, `fps`: distinct fingerprints in arrays of about `TILE_ROWS` at most.

    There are at most 17^4 = 83,521 keys whatever the input, so their counts may be
    broadcast; a crowded key is split into as many parts as it needs.
    """
    keyed = distinct.withColumn("key", sum(
        (c.cast("long") * (1 << (8 * q)) for q, c in enumerate(_quarter_counts())), F.lit(0)))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    return (keyed.join(F.broadcast(sizes), "key")
            .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")))
            .groupBy("key", "part").agg(F.collect_list("fp").alias("fps")))


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """`a`, `b`: links that connect exactly the fingerprints within `radius` bits.

    Pairs inside a tile pair are reduced to one link per member before they leave the
    task, so a large group of near copies adds links in proportion to its size.
    """
    laid = stored(tiles(distinct), "simhash-tiles")
    steps = F.array(*[F.lit(s).cast("long") for s in _near_steps(radius)])
    left = laid.select("key", F.col("part").alias("part_a"), F.col("fps").alias("fps_a"),
                       F.explode(F.transform(steps, lambda s: s + F.col("key"))).alias("near"))
    right = laid.select(F.col("key").alias("near"), F.col("part").alias("part_b"),
                        F.col("fps").alias("fps_b"))
    pairs = left.join(right, "near").where("key <> near or part_a <= part_b")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for a, b in zip(batch["fps_a"], batch["fps_b"], strict=True):
                a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
                i, j = np.nonzero(np.bitwise_count(a.view(np.uint64)[:, None]
                                                   ^ b.view(np.uint64)[None, :]) <= radius)
                if not len(i) or (len(i) == len(a) and np.array_equal(a[i], b[j])):
                    continue
                both, at = np.unique(np.concatenate((a, b)), return_inverse=True)
                root = local_roots(at[i], at[len(a) + j], len(both))
                moved = root != np.arange(len(both))
                found.append(np.stack((both[moved], both[root[moved]]), axis=1))
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return pairs.select("fps_a", "fps_b").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int,
                    radius: int) -> DataFrame:
    """`id`, `fp`, `component_id` (lowest id reachable through close fingerprints)."""
    marked = stored(fingerprints(docs, id_col, text_col, width), "simhash-fingerprints")
    lowest = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = component_roots(close_links(lowest.select("fp"), radius), "a", "b")
    placed = lowest.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    components = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fp = placed.join(components, "root").select("fp", "component_id")
    return marked.join(of_fp, "fp").select("id", "fp", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: three-word shingles,
    two bits apart at most."""
    found = near_duplicates(read(spark, data_dir, "documents"), "doc_id", "text", 3, 2)
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group, by id.

    Different texts under one id are told apart; of rows alike in id and text, one stays.
    """
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    later = near_duplicates(keyed, "_key", "text", 3, 2).where("id <> component_id").select(F.col("id").alias("_key"))
    return keyed.join(later, "_key", "left_anti").dropDuplicates(["_key"]).select(*docs.columns)
