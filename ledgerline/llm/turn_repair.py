"""Cheapest repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A well-formed conversation has an optional system turn, then user and assistant turns in pairs, or
no turn at all. Its first fault decides what a turn needs: blank and duplicate turns must be deleted,
a turn that doesn't end a sentence costs 1 if it stays. The edits are K, keep a turn; R, make it a
user or assistant turn, at cost 2; D, delete it, at cost 3; I, insert an empty user or assistant turn
anywhere, at cost 2. A conversation gets the cheapest edits that make it well-formed; of equally
cheap ones, those whose letters sort first.

A turn acts on the four states of the pattern as a min-plus matrix, whose cells hold a cost and the
letters of the edits. Conversations are sequences over nine kinds of turn and much alike. Re-Pair
finds the pairs of symbols that recur over many conversations and makes each a rule, so its matrix
is multiplied once and used wherever the rule occurs. Letters are kept as ropes: a product joins two
ropes without copying them, and two ropes are compared from the point where they part.

Conversations are streamed through partitions sorted by turn. The task holds a few bytes for each
turn; texts wait in a buffer that moves to the task's own disk when it is large.

Defined results: turns go by number (nulls first), then role and text; null roles and texts count as
empty; rows without a conversation id are conversations of one turn each; an empty table gives an
empty result; extra columns are not carried.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import product
from tempfile import SpooledTemporaryFile
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLANKS = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}

#: Conversations are solved together until they have this many turns.
SHARED_TURNS = 50_000
#: A pair becomes a rule if it occurs this often: a matrix product costs four times a step of one conversation.
LEAST_USES = 8
#: Bytes of texts that wait in memory.
BUFFER = 32 << 20

# States of the pattern: nothing yet, after a system turn, a user turn is open, a pair is complete.
STATES = range(4)
ENDS = (0, 3)
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Kinds of turn: 0 must go; then two for each role initial, the second one for turns that are cut off.
INITIALS = "sua"
KINDS = 9


class Rope(NamedTuple):
    """Letters as a tree of joins, with a digest of them (a polynomial modulo PRIME)."""

    size: int
    digest: int
    shift: int
    parts: tuple[Rope, Rope] | str


PRIME, BASE = (1 << 89) - 1, 0x5DEECE66D2B4A1F3
EMPTY = Rope(0, 0, 1, "")


def letter(char: str) -> Rope:
    return Rope(1, ord(char), BASE, char)


def joined(a: Rope, b: Rope) -> Rope:
    if not a.size or not b.size:
        return a if a.size else b
    return Rope(a.size + b.size, (a.digest * b.shift + b.digest) % PRIME, a.shift * b.shift % PRIME, (a, b))


def sorts_before(a: Rope, b: Rope) -> bool:
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x[:2] == y[:2]:
            continue
        if x.size == y.size == 1:
            return x.parts < y.parts
        if x.size >= y.size:
            left.extend(reversed(x.parts))
            right.append(y)
        else:
            left.append(x)
            right.extend(reversed(y.parts))
    return bool(right)


def letters(rope: Rope) -> str:
    out, waiting = [], [rope]
    while waiting:
        node = waiting.pop()
        if isinstance(node.parts, str):
            out.append(node.parts)
        else:
            waiting.extend(reversed(node.parts))
    return "".join(out)


Cell = tuple[int, Rope]
#: Cells by state before and after; pairs of states without a way between them are left out.
Matrix = dict[tuple[int, int], Cell]


def put(matrix: dict, key: object, cell: Cell) -> None:
    """Keep the cheaper cell, or the one whose letters sort first."""
    old = matrix.get(key)
    if old is None or cell[0] < old[0] or (cell[0] == old[0] and sorts_before(cell[1], old[1])):
        matrix[key] = cell


def times(first: Matrix, second: Matrix) -> Matrix:
    out: Matrix = {}
    for ((i, k), (cost, rope)), ((m, j), (more, rest)) in product(first.items(), second.items()):
        if k == m:
            put(out, (i, j), (cost + more, joined(rope, rest)))
    return out


def _insertions() -> Matrix:
    """No, one or two new turns: more never pay, because two lead back to the same state."""
    stay: Matrix = {(i, i): (0, EMPTY) for i in STATES}
    one = stay | {(i, j): (2, letter("I")) for role in "ua" for i, j in NEXT[role].items()}
    return times(one, one)


INSERT = _insertions()


def turn_matrix(kind: int) -> Matrix:
    """What one turn can do, with insertions before it."""
    edits: Matrix = {(i, i): (3, letter("D")) for i in STATES}
    if kind:
        role, cut_off = INITIALS[(kind - 1) // 2:][:1], (kind - 1) % 2
        for i, j in NEXT.get(role, {}).items():
            put(edits, (i, j), (cut_off, letter("K")))
        for i, j in (NEXT["u"] | NEXT["a"]).items():
            put(edits, (i, j), (2 + cut_off, letter("R")))
    return times(INSERT, edits)


TURNS = [turn_matrix(kind) for kind in range(KINDS)]


def compress(symbols: np.ndarray, least_uses: int = LEAST_USES) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair by a new symbol until none is frequent; -1 is never part of a pair.

    Rule r stands for its pair as symbol KINDS + r.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        base = KINDS + len(rules)
        left, right = symbols[:-1], symbols[1:]
        counts = np.bincount((left * base + right)[(left >= 0) & (right >= 0)], minlength=1)
        a, b = divmod(int(counts.argmax()), base)
        if counts.max() < least_uses:
            break
        at = np.flatnonzero((left == a) & (right == b))
        if a == b:
            # In a run of one symbol every second pair counts.
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = base
        symbols = np.delete(symbols, at + 1)
        rules.append((a, b))
    return symbols, rules


def cheapest_edits(conversations: list[bytes], least_uses: int = LEAST_USES) -> Iterator[tuple[int, str]]:
    """Cost and letters of the edits for each sequence of turn kinds."""
    together = np.frombuffer(b"\xff".join([*conversations, b""]), np.int8).astype(np.int64)
    symbols, rules = compress(together, least_uses)
    matrices = list(TURNS)
    for a, b in rules:
        matrices.append(times(matrices[a], matrices[b]))
    # By state before and after.
    by_start = [[[(j, *cell) for (i, j), cell in m.items() if i == start] for start in STATES] for m in matrices]
    start: dict[int, Cell] = {0: (0, EMPTY)}
    ways = start
    for symbol in symbols.tolist():
        if symbol < 0:
            ended: dict[bool, Cell] = {}
            for (i, j), (more, rest) in INSERT.items():
                if i in ways and j in ENDS:
                    put(ended, True, (ways[i][0] + more, joined(ways[i][1], rest)))
            yield ended[True][0], letters(ended[True][1])
            ways = start
            continue
        after: dict[int, Cell] = {}
        for i, (cost, rope) in ways.items():
            for j, more, rest in by_start[symbol][i]:
                put(after, j, (cost + more, joined(rope, rest)))
        ways = after


@dataclass
class Faults:
    """What is wrong with a conversation, gathered turn by turn."""

    conv_id: object
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    kinds: bytearray = field(default_factory=bytearray)
    seen: set[bytes] = field(default_factory=set)
    turn: int | None = None
    initial: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            if self.turn is not None:
                self.gaps += max(0, turn - self.turn - 1)
            self.turn = turn
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.illegal += 1
        self.initial = role[:1]
        said, digest = text.strip(BLANKS), hashlib.blake2b(f"{len(role)} {role}{text}".encode()).digest()
        blank, duplicate = not said, digest in self.seen
        cut_off = not blank and not duplicate and said[-1] not in ".!?"
        self.seen.add(digest)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += cut_off
        place = INITIALS.find(role[:1]) if role else -1
        self.kinds.append(0 if blank or duplicate else 1 + 2 * (place if place >= 0 else len(INITIALS)) + cut_off)


Edited = Iterator[tuple[str, str, str]]


def _edited(turns: IO[bytes], audit: str) -> Edited:
    """Edit, role and text of each turn that stays or is new; the given turns are read one by one."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else pickle.load(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield edit, role, text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Faults, int, str, Edited]]:
    """Every conversation of sorted rows, with its cost, edits and repaired turns (to be read in order)."""
    group: list[Faults] = []
    turns, count = SpooledTemporaryFile(BUFFER), 0

    def solved() -> Iterator[tuple[Faults, int, str, Edited]]:
        turns.seek(0)
        for faults, (cost, audit) in zip(group, cheapest_edits([bytes(f.kinds) for f in group]), strict=True):
            rows = _edited(turns, audit)
            yield faults, cost, audit, rows
            for _ in rows:
                pass

    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text")),
                                             strict=True):
            if not group or conv_id is None or conv_id != group[-1].conv_id:
                if count >= SHARED_TURNS or turns.tell() >= BUFFER:
                    yield from solved()
                    group, turns, count = [], SpooledTemporaryFile(BUFFER), 0
                elif group:
                    group[-1].seen.clear()
                group.append(Faults(conv_id))
            group[-1].add(turn, role or "", text or "")
            pickle.dump((role or "", text or ""), turns)
            count += 1
    if group:
        yield from solved()


def _over_conversations(turns: DataFrame, output: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                        columns: str) -> DataFrame:
    rows = turns.selectExpr("conv_id", "cast(turn as long) turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(output, f"conv_id {kind}, {columns}"))


def _batches(rows: Iterator[dict], size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting: list[dict] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: `conv_id`, `position` (from 0), `role`, `text` and `edit`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for faults, _, _, edited in _repaired(batches):
            for position, (edit, role, text) in enumerate(edited):
                yield {"conv_id": faults.conv_id, "position": position, "role": role, "text": text, "edit": edit}

    return _over_conversations(turns, lambda batches: _batches(rows(batches)),
                               "position long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the `cost` and letters (`audit`) of its repair, and a digest of the result.

    The digest covers `role:text` of every repaired turn, joined by line breaks, and is taken as they pass by.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for faults, cost, audit, edited in _repaired(batches):
            digest = hashlib.sha256()
            for position, (_, role, text) in enumerate(edited):
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield {"conv_id": faults.conv_id, "gaps": faults.gaps, "blank": faults.blank,
                   "duplicate": faults.duplicate, "truncated": faults.truncated, "illegal": faults.illegal,
                   "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}

    return _over_conversations(
        turns, lambda batches: _batches(rows(batches)),
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")
