"""Finds benchmark passages in documents, also with words changed, added or left out.

Edit distance between word sequences is turned into Hamming distance by a random walk (the
CGK embedding): at each step the walk copies the current word and moves on or stays, as a
random function of step and word says. Sequences a few edits apart fall into step again, so
their embeddings agree at most places. Each repetition samples a few places of a walk of
its own as a bucket, anywhere in the length of the item. Repetitions are added until passages at
the similarity bound meet in a bucket with the wanted recall. It is measured on edited copies of
the benchmark items, for short and long items apart and for each way in which edits may lie; where
it can't be reached, all windows of those items are checked instead.

Windows have the length of the item they are held against. They are placed where a run of
words of the item stands in the document: with a similarity of 0.8 or more, some run of a length
that follows from the item's own is always left intact, so no passage is missed by this. What
meets in a bucket is checked by its exact edit distance.

A benchmark is searched in parts of about `PART_WORDS` words, each of which goes to every task. A
larger benchmark takes more passes over the documents.

Defined results: letter case and punctuation don't count; null and empty texts and items match
nothing, nor do items without an id; rows are judged one by one, so null and repeated ids do no
harm; without items there are no matches.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read, stored

SIMILARITY = 0.8
RECALL = 0.99
SAMPLED_PLACES = 2
MOST_REPETITIONS = 1000
#: Edited copies for each group of item lengths and each way in which edits may lie.
COPIES = 200
#: Word numbers in a block of windows that are walked together.
BLOCK_WORDS = 1_000_000
#: Words of one part of a benchmark, about 90 MB in a task.
PART_WORDS = 300_000
SEED = 11
_WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def intact_run(size: int, similarity: float) -> int:
    """Length of the longest word run that every edited copy of an item still has."""
    edits = math.floor(size * (1 - similarity) + 1e-9)
    return max(1, math.ceil((size - edits) / (edits + 1)))


def edit_distance(item: np.ndarray, area: np.ndarray) -> int:
    """Smallest edit distance between an item and any stretch of an area, exactly."""
    steps = np.arange(len(area) + 1)
    row = np.zeros(len(area) + 1, np.int64)
    for k, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (area != word))
        # A row's insertions run from left to right: a running minimum of value minus place.
        row = np.minimum.accumulate(np.concatenate(([k], best)) - steps) + steps
    return int(row.min())


def walk(sequences: np.ndarray, lengths: np.ndarray, repetition: int) -> np.ndarray:
    """Bucket of each row (word numbers, padded to one width) in one repetition.

    A walk moves on at every other step or so, so the places lie in twice a row's own length.
    A walk that gets past the last word goes on from the first.
    """
    random = np.random.default_rng((SEED, repetition))
    places = (random.random((SAMPLED_PLACES, 1)) * 2 * lengths).astype(np.int64)
    factors = random.integers(1, 1 << 62, int(places.max()) + 1, dtype=np.int64) | 1
    at, rows = np.zeros(len(sequences), np.int64), np.arange(len(sequences))
    bucket = np.zeros(len(sequences), np.int64)
    for step, factor in enumerate(factors):
        word = sequences[rows, at]
        bucket = np.where((places == step).any(axis=0), bucket * 1_000_003 + word, bucket)
        at += (word * factor >> 40) & 1
        at[at == lengths] = 0
    return bucket


def edited_copies(words: np.ndarray, edits: int, random: np.random.Generator) -> list[list[int]]:
    """Copies of an item with so many words changed, left out or added: anywhere, and side by side
    at the start, in the middle and at the end. -1 stands for a word that no item has."""
    copy = words.tolist()
    for _ in range(edits):
        at, kind = int(random.integers(0, len(copy))), int(random.integers(0, 3))
        copy[at:at + (kind != 1)] = [] if kind == 0 and len(copy) > 1 else [-1]
    copies = [copy]
    for at in (0, int(random.integers(0, len(words) - edits + 1)), len(words) - edits):
        gone, new = ((edits, 0), (0, edits), (edits, edits))[int(random.integers(0, 3))]
        copies.append([*words[:at].tolist(), *[-1] * new, *words[at + gone:].tolist()])
    return copies


def stretch(words: np.ndarray, at: int, size: int) -> np.ndarray:
    """So many words of a text from a place on, which may lie before its start; -1 where it has none."""
    out = np.full(size, -1, np.int64)
    part = words[max(0, at):max(0, at + size)]
    out[max(0, -at):max(0, -at) + len(part)] = part
    return out


def run_codes(runs: np.ndarray) -> np.ndarray:
    """One number for each row of words; rows with the same number are nearly always equal."""
    codes = np.zeros(len(runs), np.int64)
    for words in runs.T:
        codes = codes * 1_000_003 + words
    return codes


class Index:
    """Buckets of all benchmark items, with the runs that place their windows."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY, recall: float = RECALL):
        self.similarity, self.numbers = similarity, {}
        self.items = []
        for item_id, text in sorted(items, key=lambda i: (i[0], i[1] or "")):
            if words := words_of(text):
                self.items.append((item_id, np.array([self.numbers.setdefault(w, len(self.numbers) + 1)
                                                      for w in words], np.int64)))
        #: By the length of the runs that place an item's windows: each run with its items, and the codes of all runs.
        self.runs: dict[int, dict[bytes, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, (_, words) in enumerate(self.items):
            run = intact_run(len(words), similarity)
            for at in range(len(words) - run + 1):
                self.runs[run][words[at:at + run].tobytes()].append((k, at))
        self.codes = {run: np.unique(run_codes(np.array([np.frombuffer(words, np.int64) for words in found])))
                      for run, found in self.runs.items()}
        # Plain dictionaries, so that the index can be sent to tasks.
        self.runs = {run: dict(found) for run, found in self.runs.items()}
        #: Items by the number of binary digits of their length, and the repetitions that each group needs.
        self.groups = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            self.groups[len(words).bit_length()].append(k)
        self.place_in_group = {k: place for members in self.groups.values() for place, k in enumerate(members)}
        self.repetitions = {group: self._needed(members, recall) for group, members in self.groups.items()}

    def _padded(self, sequences: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sequences), max(map(len, sequences))), np.int64)
        for row, words in zip(out, sequences, strict=True):
            row[:len(words)] = words
        return out

    def _edits(self, item: int) -> int:
        return math.floor(len(self.items[item][1]) * (1 - self.similarity) + 1e-9)

    def _needed(self, members: list[int], recall: float) -> int | None:
        """Repetitions until edited copies of these items meet them with the wanted recall,
        whichever way the edits lie; None if they don't."""
        random = np.random.default_rng(SEED)
        copies, keys = [], []
        for item in np.array(members)[random.integers(0, len(members), COPIES)].tolist():
            for copy in edited_copies(self.items[item][1], self._edits(item), random):
                keys += [(len(copies), item, at) for found, at in sorted(self.windows(np.array(copy))) if found == item]
                copies.append(np.array(copy))
        met = np.zeros(len(copies), bool)
        for repetition in range(MOST_REPETITIONS):
            for block in self._blocks([key for key in keys if not met[key[0]]]):
                lengths = np.array([len(self.items[item][1]) for _, item, _ in block])
                same = (walk(self._stretches(copies, block), lengths, repetition)
                        == walk(self._padded([self.items[item][1] for _, item, _ in block]), lengths, repetition))
                met[[block[k][0] for k in np.flatnonzero(same)]] = True
            if met.reshape(COPIES, -1).mean(axis=0).min() >= recall:
                return repetition + 1
        return None

    def _blocks(self, keys: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
        """Windows (text, item, start) in blocks of bounded size; all are for items of one group."""
        size = max(1, BLOCK_WORDS >> len(self.items[keys[0][1]][1]).bit_length()) if keys else 1
        return (keys[low:low + size] for low in range(0, len(keys), size))

    def _stretches(self, texts: Mapping[int, np.ndarray] | list[np.ndarray], block: list[tuple[int, int, int]]) -> np.ndarray:
        return self._padded([stretch(texts[place], at, len(self.items[item][1])) for place, item, at in block])

    def windows(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, start) of the windows to look at; -1 stands for words that no item has. A window
        starts before the text if the text begins within the item."""
        known, found = np.concatenate(([0], np.cumsum(words < 0))), set()
        for run, codes in self.codes.items():
            if len(words) < run:
                continue
            starts = np.flatnonzero(known[run:] == known[:-run])
            code = run_codes(words[starts[:, None] + np.arange(run)])
            places = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            found |= {(item, at - offset) for at in starts[codes[places] == code].tolist()
                      for item, offset in self.runs[run].get(words[at:at + run].tobytes(), ())}
        return found

    def matches(self, texts: list[str | None]) -> list[tuple[int, int, int, int, float]]:
        """(text's position, item id, first word, words, similarity) of the best window for
        each text and item."""
        documents, keys, get = {}, defaultdict(list), self.numbers.get
        for place, text in enumerate(texts if self.items else []):
            words = np.array([get(w, -1) for w in words_of(text)], np.int64)
            if found := self.windows(words):
                documents[place] = words
                for item, at in sorted(found):
                    keys[len(self.items[item][1]).bit_length()].append((place, item, at))
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for group, block in ((group, block) for group in keys for block in self._blocks(keys[group])):
            windows, met = self._stretches(documents, block), np.zeros(len(block), bool)
            own = np.array([self.place_in_group[item] for _, item, _ in block])
            lengths = np.array([len(self.items[item][1]) for _, item, _ in block])
            if self.repetitions[group] is None:
                met[:] = True
            for repetition in range(self.repetitions[group] or 0):
                met |= walk(windows, lengths, repetition) == self.item_buckets(group, repetition)[own]
            for k in np.flatnonzero(met).tolist():
                place, item, at = block[k]
                words, room, at = self.items[item][1], self._edits(item), max(0, at)
                area = documents[place][max(0, at - room):at + len(words) + room]
                near = 1 - edit_distance(words, area) / len(words)
                if near >= self.similarity - 1e-9:
                    size = min(len(words), len(documents[place]) - at)
                    best[place, item] = max(best.get((place, item), (0.0, 0, 0)), (near, -at, size))
        return [(place, self.items[item][0], -at, size, near) for (place, item), (near, at, size) in sorted(best.items())]

    def item_buckets(self, group: int, repetition: int) -> np.ndarray:
        """Buckets of a group's items in a repetition, computed once."""
        known = self.__dict__.setdefault("_buckets", {})
        if (group, repetition) not in known:
            members = [self.items[k][1] for k in self.groups[group]]
            known[group, repetition] = walk(self._padded(members), np.array([len(w) for w in members]), repetition)
        return known[group, repetition]


def passage_searches(items: DataFrame, part_words: int = PART_WORDS) -> Iterator[Callable[[str], Column]]:
    """For each part of a benchmark, a function on a text column that lists the items in each
    text, with the best match of each: `item_id`, `first_word`, `n_words`, `similarity`."""
    known = items.select("item_id", "text").where("item_id is not null")
    size = known.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = max(1, -(-size // part_words))
    for part in range(parts):
        some = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        # About `part_words` words come to the driver.
        yield _search(items, Index([(r["item_id"], r["text"]) for r in some.collect()]))


def _search(items: DataFrame, part: Index) -> Callable[[str], Column]:
    index = items.sparkSession.sparkContext.broadcast(part)

    @F.pandas_udf(f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, first_word: long, "
                  "n_words: long, similarity: double>>")
    def search(texts: pd.Series) -> pd.Series:
        found = [[] for _ in texts]
        for place, *match in index.value.matches(texts.to_list()):
            found[place].append(dict(zip(("item_id", "first_word", "n_words", "similarity"), match, strict=True)))
        return pd.Series(found, dtype=object)

    return search


def find_passages(docs: DataFrame, items: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """`doc_id` and the fields of `passage_searches`: one row for each document and benchmark item it holds."""
    return reduce(DataFrame.unionAll, [docs.select("doc_id", F.inline(search("text")))
                                       for search in passage_searches(items, part_words)])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def without_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    for part, search in enumerate(passage_searches(read(spark, data_dir, "benchmark"))):
        # A task holds one part at a time.
        docs = (stored(docs, "without-passages") if part else docs).where(F.size(search("text")) == 0)
    return docs
