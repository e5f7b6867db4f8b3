"""Ranked search against scoring every document for every query, on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from ledgerline.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(FOLD)))


def every_score(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, words(text)) for doc_id, text in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for query_id, text in queries:
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, known, doc_id) in enumerate(sorted(scored)[:k], 1):
            out.append((query_id, rank, doc_id if known else None, -score))
    return out


def test_results_match_scoring_everything(spark):
    random.seed(2)
    vocabulary = ["a", "Bc", "é", "日本", "x1", "7", "İ", *(f"w{k}" for k in range(90))]

    def text(size: int) -> str | None:
        return random.choice([None, "", "--", *(", ".join(random.choices(vocabulary, k=size)) for _ in range(9))])

    docs = [(random.choice([None, *range(1, 300)]), text(random.randint(1, 60))) for _ in range(500)]
    # Queries of up to 150 terms need masks of several words.
    queries = [(k, text(random.choice([2, 20, 150]))) for k in range(30)] + [(3, "a x1")]
    frames = (spark.createDataFrame(docs, "id long, text string").selectExpr("*", "0 as score", "1 as `my col`"),
              spark.createDataFrame(queries, "rank long, text string"))
    for block_terms in (20_000, 100):
        found = search(*frames, "id", "text", "rank", "text", 10, block_terms).collect()
        assert sorted(map(tuple, found), key=repr) == sorted(every_score(docs, queries, 10), key=repr)


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    for a, b in ((docs.where("false"), docs), (docs, docs.where("false")), (docs.where("id = 2"), docs)):
        assert search(a, b, "id", "text", "id", "text", 10).count() == 0
