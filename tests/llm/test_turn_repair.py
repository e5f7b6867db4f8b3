"""Conversation repair against trying every list of edits, on small conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from ledgerline.llm.turn_repair import KINDS, cheapest_edits, repair_report, repaired_turns

WELL_FORMED = re.compile("(s?(ua)+)?")


def by_trial(kinds: bytes) -> tuple[int, str]:
    """The cheapest edits, then the first by their letters, among all that lead to a well-formed conversation."""
    best = (3 * len(kinds), "D" * len(kinds))

    def extend(at: int, roles: str, cost: int, edits: str) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(kinds) and WELL_FORMED.fullmatch(roles):
            best = min(best, (cost, edits))
        for role in "ua":
            extend(at, roles + role, cost + 2, edits + "I")
        if at < len(kinds):
            extend(at + 1, roles, cost + 3, edits + "D")
            if kinds[at]:
                own, cut_off = "sua?"[(kinds[at] - 1) // 2], (kinds[at] - 1) % 2
                extend(at + 1, roles + own, cost + cut_off, edits + "K")
                for role in "ua":
                    extend(at + 1, roles + role, cost + 2 + cut_off, edits + "R")

    extend(0, "", 0, "")
    return best


def test_edits_match_trying_them_all():
    random.seed(3)
    sequences = [bytes(s) for n in range(3) for s in product(range(KINDS), repeat=n)]
    sequences += [bytes(random.choices(range(KINDS), k=random.randint(3, 6))) for _ in range(150)]
    expected = [by_trial(s) for s in sequences]
    for least_uses in (2, 8, 10**9):
        assert list(cheapest_edits(sequences, least_uses)) == expected


def test_rules_do_not_change_a_long_conversation():
    random.seed(4)
    long = [bytes(random.choices([3, 5, 3, 5, 0, 4, 6, 1, 7], k=3000))]
    assert list(cheapest_edits(long, 2)) == list(cheapest_edits(long, 10**9))


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes"),
            (2, None, "user", None), (2, 5, "assistant", " \n"), (3, 2, "tool", "Done."), (3, 3, "user", "Hi."),
            (None, 1, "user", "Hi."), (None, 2, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "0 as cost", "1 as position", "2 as `my col`")
    report = {r["conv_id"]: r for r in repair_report(turns).collect() if r["conv_id"] is not None}
    assert report[1][1:8] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert report[2][1:8] == (0, 2, 0, 0, 0, 6, "DD")
    assert report[3][1:8] == (0, 0, 0, 0, 1, 4, "RR")
    texts = {1: "system:Be kind.\nuser:Hi?\nassistant:Yes", 2: "", 3: "user:Done.\nassistant:Hi."}
    assert {k: r["repaired_sha256"] for k, r in report.items()} == {
        k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
    repaired = repaired_turns(turns).where("conv_id is not null").orderBy("conv_id", "position").collect()
    assert [(r["conv_id"], f"{r['role']}:{r['text']}") for r in repaired] == [
        (k, line) for k, t in texts.items() if t for line in t.split("\n")]
    # Each turn without a conversation id is repaired by itself.
    assert [r["audit"] for r in repair_report(turns.where("conv_id is null")).collect()] == ["KI", "KI"]
    assert repair_report(turns.where("false")).count() == 0
