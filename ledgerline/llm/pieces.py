"""Word-piece counts of whole texts in linear time, without building the pieces.

Every word is matched greedily: the longest piece of the vocabulary that the rest of the
word begins with comes off, again and again. A trie over the vocabulary has a failure link
on each node: where to go on once the longest pieces of the node's text have been taken
off, with the number of pieces taken. One pass over a word then adds up these numbers and
never steps back.

Defined results: a null, empty or blank text counts as it is split (null: empty, 0 pieces);
repeated rows keep their rows; an empty table gives an empty result; extra columns are
not carried.
"""

from __future__ import annotations

import functools
import json
from collections import deque

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import SPLIT_PATTERN, byte_alphabet, default_vocabulary
from ledgerline.llm.storage import read

#: Words whose counts a worker remembers before it starts over.
REMEMBERED_WORDS = 200_000


class PieceCounter:
    """Trie with failure links over byte pieces; every single byte must be a piece."""

    def __init__(self, pieces: list[bytes]):
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.step.setdefault(node << 8 | byte, len(is_piece))
                if node == len(is_piece):
                    is_piece.append(False)
            is_piece[node] = True
        if missing := [b for b in range(256) if b not in self.step or not is_piece[self.step[b]]]:
            raise ValueError(f"the vocabulary has no piece for the bytes {missing[:5]}")
        children: list[list[tuple[int, int]]] = [[] for _ in is_piece]
        for edge, node in self.step.items():
            children[edge >> 8].append((edge & 255, node))
        self.link, self.popped = [0] * len(is_piece), [0] * len(is_piece)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if is_piece[node]:
                    self.popped[node] = 1
                else:
                    taken, at = self._follow(self.link[parent], byte)
                    self.link[node], self.popped[node] = at, taken + self.popped[parent]

    def _follow(self, node: int, byte: int) -> tuple[int, int]:
        taken = 0
        while (after := self.step.get(node << 8 | byte)) is None:
            taken, node = taken + self.popped[node], self.link[node]
        return taken, after

    def count(self, word: bytes) -> int:
        """Number of greedy longest-match pieces of a word."""
        step, link, popped, node, total = self.step, self.link, self.popped, 0, 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
            node = after
        while node:
            total += popped[node]
            node = link[node]
        return total


def byte_pieces(vocabulary: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, without its control tokens."""
    spec, alphabet = json.loads(vocabulary), byte_alphabet()
    control = {t["content"] for t in spec["added_tokens"]}
    return [bytes(alphabet[c] for c in token) for token in spec["model"]["vocab"] if token not in control]


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: str) -> tuple[PieceCounter, dict[str, int]]:
    return PieceCounter(byte_pieces(vocabulary)), {}


def count_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """The id column, `n_tokens` and `n_words` of every row's whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    words_of = regex.compile(SPLIT_PATTERN)

    @F.pandas_udf("struct<n_tokens: long, n_words: long>")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter, known = _counter(shared.value)
        rows = []
        for text in texts:
            words = words_of.findall(text or "")
            for word in set(words).difference(known):
                known[word] = counter.count(word.encode("utf-8"))
            rows.append((sum(map(known.__getitem__, words)), len(words)))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        return pd.DataFrame(rows, columns=["n_tokens", "n_words"])

    return docs.select(id_col, counts(text_col).alias("counts")).select(id_col, "counts.*")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word-piece count of every document."""
    return count_pieces(read(spark, data_dir, "documents"), "doc_id", "text", default_vocabulary())
