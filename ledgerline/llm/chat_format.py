"""Chat formatting with any template, and a loss mask read off its output.

A template is a function from a list of (role, text) turns to one string, and nothing is
known about how it works. Successive prefixes of a conversation are rendered and compared:
what the longer prefix adds is the span of its last turn. If the longer output doesn't begin
with the shorter one, the template has rewritten earlier turns, and the row says how many
characters it changed. The text inside a span is found by rendering the turn with two probe
texts: what both have in common is the template's own.

Every prefix starts with the first turn, because a template may use or change any turn at any
time. So work grows with the square of a conversation's length. Conversations are streamed
through sorted partitions, and memory holds one of them at a time.

Defined results: null roles and texts count as empty; turns go by number (nulls first), then
role and text, and repeated rows are turns of their own; rows without a conversation id are
conversations of one turn each; an empty table gives an empty result; extra columns are not carried.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

#: Strings that chat models take for control marks; in a text they get a backslash after
#: their first character, and one more for each that is already there.
CONTROL = r"""/?s>|/?INST\]|/?SYS>>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|\|eot_id\|>"""
_MARK = re.compile(rf"([<\[])(\\*)(?=(?:{CONTROL}))")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?=(?:{CONTROL}))")
_TURN = re.compile(r"(?s)<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n")


def escape(text: str) -> str:
    """Break up control marks in a text; `unescape` gives the text back."""
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: Turns) -> str:
    """The standard template: every turn between a start mark with its role and an end mark."""
    return "".join(f"<|im_start|>{_one_line(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def _one_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def parse_turn(span: str) -> tuple[str, str]:
    """Role and text of one turn of the standard template."""
    role, text = _TURN.fullmatch(span).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def _in_common(one: str, two: str) -> int:
    """Characters that two strings begin with alike, by halving: they may be very long."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _text_edges(template: Callable[[Turns], str], history: Turns, role: str) -> tuple[int, int]:
    """Characters of the template's own before and after the text of the next turn."""
    one, two = (template([*history, (role, probe)]) for probe in ("0", "1"))
    return _in_common(one, two), _in_common(one[::-1], two[::-1])


def format_turns(turns: DataFrame, template: Callable[[Turns], str] = render) -> DataFrame:
    """One row per turn, in order within each partition.

    `conv_id`, `role`; `formatted`: what the turn adds to the output; `text_start` and
    `text_end`: where its text lies in that; `in_loss`: whether that text is trained on
    (assistant turns); `rewritten`: characters of earlier turns that the template changed.
    """

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, history, shown = None, [], ""
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv"], batch["role"], batch["text"], strict=True):
                if conv != current or not conv:
                    current, history, shown = conv, [], ""
                longer = template([*history, (role, text)])
                same = _in_common(shown, longer)
                before, after = _text_edges(template, history, role)
                rows.append((conv, role, longer[same:], max(0, before - same), len(longer) - after - same,
                             role == "assistant", len(shown) - same))
                history.append((role, text))
                shown = longer
            yield pd.DataFrame(rows, columns=["conv", "role", "formatted", "text_start", "text_end",
                                              "in_loss", "rewritten"])

    # A text key keeps conversations without an id apart from all others.
    keyed = turns.select(F.coalesce(F.concat(F.lit("#"), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
                         "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    ordered = keyed.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    done = ordered.select("conv", "role", "text").mapInPandas(
        spans, "conv string, role string, formatted string, text_start long, text_end long, "
               "in_loss boolean, rewritten long")
    kind = turns.schema["conv_id"].dataType
    return done.select(F.expr("nullif(substring(conv, 2), '')").cast(kind).alias("conv_id"),
                       *[c for c in done.columns if c != "conv"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: one row of sizes and digests for each.

    `turns_sha256` covers role and text of every turn, each followed by a newline;
    `loss_sha256` covers the unescaped texts under the loss mask.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, total, turns_hash, loss_hash = None, None, None, None

        def close() -> list[tuple]:
            return [] if total is None else [(None if current == "" else int(current), total[0],
                                              turns_hash.hexdigest(), total[1], loss_hash.hexdigest(), total[2])]

        for batch in batches:
            rows = []
            for conv, span, start, end, in_loss in zip(*(batch[c] for c in (
                    "conv", "formatted", "text_start", "text_end", "in_loss")), strict=True):
                if total is None or conv != current or not conv:
                    rows += close()
                    current, total, turns_hash, loss_hash = conv, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                role, text = parse_turn(span)
                turns_hash.update(f"{role}\n{text}\n".encode())
                total[0] += 1
                total[2] += len(span)
                if in_loss:
                    trained = unescape(span[start:end])
                    total[1] += len(trained)
                    loss_hash.update(trained.encode())
            yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})
        yield pd.DataFrame(close(), columns=columns).astype({"conv_id": "Int64"})

    spans = format_turns(turns).withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    return spans.select("conv", "formatted", "text_start", "text_end", "in_loss").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
