"""Ranked lexical search of all documents for a set of query texts, by masks of matched terms.

Documents are reduced to the counts of those terms that any query asks for. Each task then takes its
documents in slices. A bitmap for every term marks the documents of the slice that hold it. For one
query, its terms' bitmaps give each document a mask of the terms it matches, and documents with the
same mask form a group. The best score that a mask can reach is known from the best part of each
term in the slice, so groups are scored from the highest such bound down, until no bound reaches the
last place of the list. The lists of all tasks are merged at the end. Nothing is left out: a group is
skipped only where none of its documents can enter the list.

Queries are searched in blocks of a bounded number of terms, because each block goes to every task;
more queries mean more blocks, each of which reads the documents once.

A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower case. All scores are
integers:

* weight of a term: floor(1000 ln((2N + 2) / (2 df + 1))), N documents with terms, df of them with this one
* length of a document: m = 10 + 90 n N div L, its n terms against the mean of L terms over N documents
* part of a term in a document, tf times in it: (10^9 tf) div (1000 tf + 8 m)

A document's score sums weight times part over the query's different terms.

Defined results: null and empty texts hold no terms, and a query without terms has no results; equal
scores go by ascending id, nulls first; repeated rows are documents or queries of their own; empty
tables give an empty result; extra columns are not carried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read, stored
from ledgerline.operators.ranking import top_per_group

#: Terms of one block of queries, all of which every task holds (a longer query is a block by itself).
BLOCK_TERMS = 20_000
#: Bits of the bitmaps of one slice of documents.
SLICE_BITS = 1 << 26
#: Documents to score before the list is looked at again.
STEP = 64
NO_ID = np.iinfo(np.int64).min

_SPLIT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order, with repeats."""
    return (text or b"").translate(_SPLIT).split()


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`query` (a number), `query_id` and its different `terms`."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text))) for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"query": batch["query"], "terms": pa.array(found, pa.list_(pa.binary()))})

    numbered = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col(id_col).alias("query_id"),
                                     F.col(text_col).alias("text")), "queries")
    found = numbered.select("query", "text").mapInArrow(split, "query long, terms array<binary>")
    return stored(numbered.select("query", "query_id").join(found.where("size(terms) > 0"), "query"), "query-terms")


def _term_counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """`id`, `length` (all terms) and the numbers and counts of the vocabulary's terms for every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = terms(text)
                hits = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                number, times = np.unique(hits[hits >= 0], return_counts=True)
                lengths.append(len(words))
                numbers.append(number)
                counts.append(times)
            ends = np.cumsum([0, *map(len, numbers)], dtype=np.int32)
            columns = [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *part]).astype(kind))
                       for part, kind in ((numbers, np.int32), (counts, np.int64))]
            yield pa.record_batch({"id": batch["id"], "length": pa.array(lengths, pa.int64()),
                                   "terms": columns[0], "counts": columns[1]})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        count, "id long, length long, terms array<int>, counts array<long>")


class _Slice:
    """Some documents of a task, with a bitmap of documents for each term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary_size: int, documents: int, total_length: int) -> None:
        term_lists, count_lists = batch["terms"], batch["counts"]
        self.ids = batch["id"].fill_null(NO_ID).to_numpy()
        self.terms = term_lists.flatten().to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(term_lists.value_lengths().to_numpy())])
        at = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        m = 10 + 90 * batch["length"].to_numpy() * documents // total_length
        times = count_lists.flatten().to_numpy()
        self.parts = 1_000_000_000 * times // (1000 * times + 8 * m[at])
        self.best = np.zeros(vocabulary_size, np.int64)
        np.maximum.at(self.best, self.terms, self.parts)
        width = -(-len(self.ids) // 8)
        self.bitmaps = np.zeros(vocabulary_size * width, np.uint8)
        np.bitwise_or.at(self.bitmaps, self.terms * np.int64(width) + at // 8, (1 << at % 8).astype(np.uint8))
        self.bitmaps = self.bitmaps.reshape(vocabulary_size, width)

    def groups(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document the number of its mask, and for each mask (a column) the terms it holds."""
        held = np.unpackbits(self.bitmaps[query], axis=1, count=len(self.ids), bitorder="little")
        packed = np.packbits(held, axis=0)
        packed = np.pad(packed, ((0, -len(packed) % 8), (0, 0))).T.copy().view(np.uint64)
        _, first, group = np.unique(packed[:, 0], return_index=True, return_inverse=True)
        for word in packed.T[1:]:
            _, value = np.unique(word, return_inverse=True)
            _, first, group = np.unique(group * len(self.ids) + value, return_index=True, return_inverse=True)
        return group, held[:, first]

    def scores(self, documents: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact scores of documents that hold a term, given every term's weight in the query."""
        sizes = self.starts[documents + 1] - self.starts[documents]
        begins = np.cumsum(sizes) - sizes
        entries = np.repeat(self.starts[documents] - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(weight[self.terms[entries]] * self.parts[entries], begins)


def _improved(best: np.ndarray, part: _Slice, query: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The k best (score, id) rows of a query after a slice of documents; `best` is sorted."""
    group, held = part.groups(query)
    bounds = (weights[query] * part.best[query]) @ held.astype(np.int64)

    def least() -> int:
        """A score that a document must reach to matter: equal scores may still win by their id."""
        return max(1, best[-1, 0]) if len(best) == k else 1

    open_docs = np.flatnonzero(bounds[group] >= least())
    # Whole groups, from the highest bound down.
    open_docs = open_docs[np.lexsort((group[open_docs], -bounds[group[open_docs]]))]
    asked = np.zeros_like(weights)
    asked[query] = weights[query]
    done, step = 0, STEP
    while done < len(open_docs) and bounds[group[open_docs[done]]] >= least():
        some = open_docs[done:done + step]
        found = np.column_stack([part.scores(some, asked), part.ids[some]])
        best = np.concatenate([best, found[found[:, 0] > 0]])
        best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        done, step = done + step, 2 * step
    return best


def _search_block(counts: DataFrame, queries: dict[int, np.ndarray], weights: np.ndarray, documents: int,
                  total_length: int, k: int) -> DataFrame:
    """The k best documents of each task for each query: `query`, `id`, `score`."""
    rows = max(STEP, SLICE_BITS // max(1, len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: np.empty((0, 2), np.int64) for query in queries}
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = _Slice(batch.slice(start, rows), len(weights), documents, total_length)
                best = {query: _improved(top, part, queries[query], weights, k) for query, top in best.items()}
        for query, top in best.items():
            yield pa.record_batch({"query": pa.array(np.full(len(top), query), pa.int64()),
                                   "id": pa.array(top[:, 1], mask=top[:, 1] == NO_ID), "score": pa.array(top[:, 0])})

    return counts.mapInArrow(search, "query long, id long, score long")


def search(docs: DataFrame, queries: DataFrame, id_col: str, text_col: str, query_id_col: str, query_text_col: str,
           k: int, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """`query_id`, `rank` (from 1), `id` and `score` of the k best documents of every query."""
    asked = _query_terms(queries, query_id_col, query_text_col)
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    results = [asked.sparkSession.createDataFrame([], "query long, id long, score long")]
    for block in range(blocks):
        # About `block_terms` terms come to the driver, and from there to every task.
        taken = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "terms").collect()
        vocabulary = {term: number for number, term in enumerate(sorted({bytes(t) for row in taken for t in row.terms}))}
        counts = stored(_term_counts(docs, id_col, text_col, vocabulary), "term-counts")
        documents, total_length = counts.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first()
        if not documents:
            break
        held_by = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by.get(t, 0) + 1)))
                            for t in range(len(vocabulary))], np.int64)
        numbers = {row["query"]: np.array([vocabulary[bytes(t)] for t in row.terms]) for row in taken}
        results.append(_search_block(counts, numbers, weights, documents, total_length, k))
    best = top_per_group(reduce(DataFrame.unionAll, results), ["query"],
                         [F.col("score").desc(), F.col("id").asc_nulls_first()], k, rank_column="rank")
    return best.join(asked.select("query", "query_id"), "query").select("query_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), "doc_id", "text",
                  "item_id", "text", k=10).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
