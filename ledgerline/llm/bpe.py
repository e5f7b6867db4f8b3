"""Byte-pair encoding and decoding of whole texts, exact for any length.

Short texts are encoded where they lie. A long text is cut into pieces that become rows
of their own, so that many tasks encode them at once. Most cuts fall before white space
that follows a word, where the splitting pattern always ends a token. A stretch without
such a place (a long word, an encoded file, a row of dashes) is cut in the middle, and
the pieces are put together as a tree: the text around each join is encoded again in a
growing window until it gives a token of either side at its old place. Every adjacent pair
of tokens is then one that the encoder itself makes, which fixes the whole encoding.

Vocabulary files are those of the `tokenizers` library with a byte-level BPE model. Token
ids travel as little-endian unsigned 32-bit integers in one binary value per text.

Defined results: a null text counts as empty and has no ids; repeated rows keep their
rows; an empty table gives an empty result; other columns are not touched.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.storage import read

#: Splitting pattern of the byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECE_CHARS = 32_768
#: Bytes next to a cut or a window's edge in which a token isn't trusted; the splitting
#: pattern looks at most five characters around a boundary.
MARGIN = 32
_CLEAN_CUT = re.compile(r"(?<=[^\W_])(?= [^\W\d_])")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others follow from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for the text of a vocabulary file; one per Python worker."""
    spec, alphabet = json.loads(vocabulary), byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@functools.lru_cache(maxsize=2)
def _token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes of every token. Decoding needs no more, and an encoder takes far more memory."""
    spec, alphabet = json.loads(vocabulary), byte_alphabet()
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()
            if i not in special} | special


class Codec:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary

    @functools.cached_property
    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.vocabulary)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        token = _token_bytes(self.vocabulary)
        return b"".join([token[i] for i in ids.tolist()]).decode("utf-8", "replace")

    def _spans(self, ids: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the byte offsets at which their tokens begin and end."""
        sizes = [len(self.encoding.decode_single_token_bytes(i)) for i in ids.tolist()]
        ends = np.cumsum(sizes, dtype=np.int64) + start
        return ids, ends - np.array(sizes, np.int64), ends

    def join(self, left: np.ndarray, right: np.ndarray, window: int = 256) -> np.ndarray:
        """Ids of two neighbouring pieces together, as if they had never been cut.

        `window` is the number of tokens that are encoded again on either side; it
        doubles until both sides agree, at the latest when it holds both pieces.
        """
        while True:
            before, after = left[-window:], right[:window]
            data = self.encoding.decode_bytes([*before.tolist(), *after.tolist()])
            start, stop = _character_edges(data)
            before, after = self._spans(before, 0), self._spans(after, 0)
            seam = int(before[2][-1])
            after = (after[0], after[1] + seam, after[2] + seam)
            middle = self._spans(self.encode(data[start:stop].decode("utf-8")), start)
            head, tail = (0, 0), (len(middle[0]), len(right))
            if window < len(left):
                head = _agreed(middle, before, start + MARGIN, seam - MARGIN, -1)
            if window < len(right):
                tail = _agreed(middle, after, seam + MARGIN, stop - MARGIN, 0)
            if head and tail:
                kept = head[1] + max(0, len(left) - window)
                return np.concatenate((left[:kept], middle[0][head[0]:tail[0]], right[tail[1]:]))
            window *= 2


def _character_edges(data: bytes) -> tuple[int, int]:
    """The largest part of UTF-8 bytes that begins and ends between characters."""
    start, stop = 0, len(data)
    while start < stop and data[start] & 0xC0 == 0x80:
        start += 1
    for back in range(1, min(4, stop - start) + 1):
        lead = data[stop - back]
        if lead & 0xC0 != 0x80:
            size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            return start, stop if size == back else stop - back
    return start, stop


def _agreed(middle: tuple, side: tuple, low: int, high: int, which: int) -> tuple[int, int] | None:
    """Positions in `middle` and `side` of the last (-1) or first (0) token that both have
    at the same place between two offsets; None if there is none."""
    ids, begins, ends = middle
    at = np.minimum(np.searchsorted(side[1], begins), len(side[0]) - 1)
    same = ((side[0][at] == ids) & (side[1][at] == begins) & (side[2][at] == ends)
            & (begins >= low) & (ends <= high))
    found = np.flatnonzero(same)
    return (int(found[which]), int(at[found[which]])) if len(found) else None


def cut(text: str, size: int) -> list[tuple[str, bool]]:
    """Pieces of about `size` characters, each with whether its start is a clean cut."""
    pieces, start, clean = [], 0, True
    while len(text) - start > size:
        found = _CLEAN_CUT.search(text, start + size // 2, start + size + 2)
        end = found.start() if found else start + size
        pieces.append((text[start:end], clean))
        start, clean = end, found is not None
    return [*pieces, (text[start:], clean)]


def assemble(codec: Codec, parts: list[tuple[np.ndarray, bool]]) -> np.ndarray:
    """Join the ids of a text's pieces pairwise, level by level."""
    while len(parts) > 1:
        parts = [(parts[k][0] if k + 1 == len(parts) else
                  np.concatenate((parts[k][0], parts[k + 1][0])) if parts[k + 1][1] else
                  codec.join(parts[k][0], parts[k + 1][0]), parts[k][1])
                 for k in range(0, len(parts), 2)]
    return parts[0][0]


def load_vocabulary(path: str) -> str:
    """Text of a vocabulary file; a vocabulary has a fixed size, so it may go to every task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, text_col: str, vocabulary: str,
           piece_chars: int = PIECE_CHARS, decoded: bool = False) -> DataFrame:
    """`docs` with `ids`: every text encoded in full (an earlier `ids` column is replaced).

    Long texts are cut into pieces, which are encoded by themselves and joined by text, so
    copies are encoded once and rows need no unique id. With `decoded`, a column of that name
    holds what `decode` makes of the ids. The same Python worker then does both; `decode`
    after this needs a second one for each task, with a vocabulary of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    made = ["ids", "decoded"] if decoded else ["ids"]

    # Texts are read one by one from the Arrow batch, so that a task holds them once.
    def ids_of(codec: Codec, texts: pa.Array) -> pa.Array:
        return pa.array((codec.encode(t.as_py() or "").astype("<u4").tobytes() for t in texts), pa.binary())

    @F.arrow_udf("binary")
    def to_ids(texts: pa.Array) -> pa.Array:
        return ids_of(Codec(shared.value), texts)

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def to_ids_and_back(texts: pa.Array) -> pa.Array:
        codec = Codec(shared.value)
        ids = ids_of(codec, texts)
        back = pa.array((codec.decode(np.frombuffer(i.as_py(), "<u4")) for i in ids), pa.string())
        return pa.StructArray.from_arrays([ids, back], made)

    @F.pandas_udf("array<struct<piece: string, clean: boolean>>")
    def to_pieces(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"piece": p, "clean": c} for p, c in cut(t, piece_chars)])

    def join_pieces(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        parts = [(np.frombuffer(i, "<u4"), c) for i, c in zip(rows["ids"], rows["clean"], strict=True)]
        codec = Codec(shared.value)
        ids = assemble(codec, parts)
        return pd.DataFrame({"digest": rows["digest"].iloc[:1], "joined": [ids.astype("<u4").tobytes()],
                             "back": [codec.decode(ids) if decoded else None]})

    long = F.coalesce(F.length(text_col), F.lit(0)) > piece_chars
    digest = F.sha2(text_col, 256)
    pieces = docs.where(long).select(digest.alias("digest"), F.posexplode(to_pieces(text_col)).alias("pos", "cut")).select(
        "digest", "pos", "cut.piece", "cut.clean").dropDuplicates(["digest", "pos"])
    joined = pieces.select("digest", "pos", "clean", to_ids("piece").alias("ids")).groupBy("digest").applyInPandas(
        join_pieces, "digest string, joined binary, back string")
    cut_up = docs.where(long).withColumn("ids", digest)
    columns = [cut_up[f"`{c}`"] for c in cut_up.columns if c not in made]
    results = [joined[c].alias(name) for c, name in zip(("joined", "back"), made, strict=False)]
    whole = cut_up.join(joined, cut_up["ids"] == joined["digest"]).select(*columns, *results)
    short = docs.where(~long).withColumn("ids", to_ids_and_back(text_col) if decoded else to_ids(text_col))
    if decoded:
        short = short.withColumns({name: F.col("ids").getField(name) for name in made})
    return short.unionByName(whole)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds `decoded`, the text that the ids stand for; a column of that name is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def to_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(shared.value)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low:low + 1000]
                yield part.assign(decoded=[codec.decode(np.frombuffer(i, "<u4")) for i in part[ids]])

    # Columns pass by number, because their names may be anything.
    names = {f"c{k}": name for k, name in enumerate(c for c in encoded.columns if c != "decoded")}
    ids = next(number for number, name in names.items() if name == "ids")
    numbered = encoded.select(*[F.col(f"`{name}`").alias(number) for number, name in names.items()])
    fields = T.StructType([*numbered.schema, T.StructField("decoded", T.StringType())])
    return numbered.mapInPandas(to_text, fields).select(
        *[F.col(number).alias(name) for number, name in names.items()], "decoded")


def round_trip_digests(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """Per text: its number of tokens, and digests of its ids and of the decoded text."""
    return encode(docs.select(id_col, text_col), text_col, vocabulary, decoded=True).select(
        id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return round_trip_digests(read(spark, data_dir, "documents"), "doc_id", "text", default_vocabulary())


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids as the last step of corpus preparation."""
    return encode(docs, "text", default_vocabulary()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
