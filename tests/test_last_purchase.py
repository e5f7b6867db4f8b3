"""Last-purchase lookup against a plain search through every row, on questions made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re

from ledgerline.operators import chat

NAMES = ["Corner Shop", "corner shop #2", "A", "Ab", "", "Café 100%", "back\\slash", "A_B", None]
PAYEES = ["shop", "a", "ab", "%", "_", "__", "c%r", "CAFÉ", "back\\", "zzz", "o", "#2", None]
START = dt.date(2025, 1, 1)


def contains(name: str, pattern: str) -> bool:
    plain = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern.lower())
    return re.search(plain, name.lower(), re.DOTALL) is not None


def test_lookup_matches_a_search_through_all_rows(spark):
    random.seed(8)
    ledger = [(f"t{k}", random.choice("xy"), START + dt.timedelta(days=random.randrange(40)), k * 10,
               random.choice([None, False, False, True]), random.choice(NAMES)) for k in range(120)]
    ledger.append(("undated", "x", None, 5, False, "Corner Shop"))
    asked = [(f"e{k}", random.choice("xyz"), random.choice(PAYEES),
              dt.datetime(2025, 1, 1, 23, 59) + dt.timedelta(days=random.randrange(-2, 45))) for k in range(150)]
    found = chat.last_purchase_lookup(
        spark.createDataFrame(ledger, "id string, budget_id string, date date, amount long, deleted boolean, payee_name string"),
        spark.createDataFrame(asked, "event_id string, budget_id string, payee string, event_time timestamp")).collect()
    expected = {}
    for event, budget, payee, at in asked:
        if payee is not None:
            rows = [(-r[2].toordinal(), r[0], r[5]) for r in ledger if r[1] == budget and not r[4] and r[5] is not None
                    and r[2] is not None and r[2] <= at.date() and contains(r[5], payee)]
            expected[event] = min(rows)[1:] if rows else (None, None)
    assert len(found) == len(expected)
    assert {r["event_id"]: (r["match_id"], r["match_payee_name"]) for r in found} == expected
    assert sum(v[0] is not None for v in expected.values()) > 50
