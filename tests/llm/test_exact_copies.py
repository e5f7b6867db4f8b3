"""Exact copies against plain grouping of the whole texts, on small rows made up for the test."""

from __future__ import annotations

import random
import string
from collections import defaultdict

from ledgerline.llm.exact_copies import distinct_documents, exact_copies

SCHEMA = "doc_id long, text string, digit int, `my col` string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_rows() -> list[tuple]:
    random.seed(1)
    texts = [None, "", "Ab", "ab", "abÄ", "abä", "ab\n", "日本" * 30, "x" * 500, "X" * 500, "x" * 499 + "y"]
    texts += ["".join(random.choices("aAb", k=k % 9)) for k in range(40)]
    return [(random.choice([None, *range(60)]), random.choice(texts), k, "kept") for k in range(400)]


def test_copies_match_plain_grouping(spark):
    rows = made_up_rows()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    # Digits of one and of 64 characters first: many passes, and few.
    for first, growth in ((1, 2), (64, 16)):
        found = exact_copies(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", first, growth).collect()
        assert sorted(r["doc"]["digit"] for r in found) == list(range(len(rows)))
        for r in found:
            ids = groups[(r["doc"]["text"] or "").translate(FOLD)]
            assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
            assert r["group_size"] == len(ids)
            assert not r["kept"] or r["doc"]["doc_id"] == r["keep_id"]
        assert sum(r["kept"] for r in found) == len(groups)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(1, "One", 1, "a"), (2, "one", 2, "b"), (2, "one", 3, "c"), (3, "two", 4, "d")], SCHEMA)
    kept = distinct_documents(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert distinct_documents(docs.where("false"), "doc_id", "text").count() == 0
