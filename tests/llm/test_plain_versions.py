"""Corpus operators against slow, plain versions of themselves, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from math import log1p

import numpy as np
import pytest

from ledgerline.llm import bpe, decontamination, line_dedup, page_text, personal_data, toxicity


def words(stem: str, count: int) -> str:
    return " ".join(f"{stem}{k}" for k in range(count))


def nearest(item: list[str], text: list[str]) -> int:
    """Smallest edit distance between an item and any stretch of a text."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        before, row = row, [k]
        for at, other in enumerate(text, 1):
            row.append(min(before[at] + 1, row[-1] + 1, before[at - 1] + (word != other)))
    return min(row)


def edited(text: str, share: float) -> str:
    copy = text.split()
    for _ in range(round(share * len(copy))):
        at = random.randrange(len(copy))
        copy[at:at + 1] = random.choice([[], ["new"], [copy[at], "more"]])
    return " ".join(copy)


@pytest.fixture
def passages():
    random.seed(5)
    items = [(k, words(f"i{k}w", size)) for k, size in enumerate([1, 3, 5, 8, 12, 20, 33, 50])]
    texts = [f"{words('a', 9)} {edited(text, share)} {words('b', 9)}" for _, text in items for share in (0, 0.1, 0.2, 0.3)]
    return items, [*texts, None, "", "new"]


def test_matches_are_all_passages_near_enough(passages, monkeypatch):
    items, texts = passages
    # With no repetitions the recall can't be reached: every window is then checked.
    monkeypatch.setattr(decontamination, "MOST_REPETITIONS", 0)
    found = {(place, item_id) for place, item_id, *_ in decontamination.Index(items).matches(texts)}
    assert found == {(place, item_id) for place, text in enumerate(texts) for item_id, item in items
                     if text and nearest(item.split(), text.split()) <= 0.2 * len(item.split())}


def test_a_benchmark_is_searched_in_parts(spark, passages):
    items, texts = passages
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (sorted(decontamination.find_passages(docs, benchmark, size).collect()) for size in (300_000, 20))
    assert whole == parts and len({r["item_id"] for r in whole}) == len(items)


def test_a_short_item_adds_no_windows_for_the_others(passages):
    items, texts = passages
    long, all_items = decontamination.Index(items[5:]), decontamination.Index([(99, "a1"), *items[5:]])

    def windows(index: decontamination.Index, text: str) -> set[tuple[int, int]]:
        numbers = np.array([index.numbers.get(w, -1) for w in text.split()], np.int64)
        return {(index.items[item][0], at) for item, at in index.windows(numbers)}

    for text in filter(None, texts):
        assert {w for w in windows(all_items, text) if w[0] != 99} == windows(long, text)


def test_clauses_are_read_as_a_plain_reader_would():
    random.seed(7)
    grammar = toxicity.Grammar({"grobb": 2.0})
    listed = {"grobby": "insult", "killing": "threat", "you": "target", "not": "not", "said": "report", "tree": None}
    for _ in range(300):
        tokens = random.choices([*listed, "."], k=12)
        sums, seen = dict.fromkeys(toxicity.FEATURES, 0.0), set()
        for token in tokens:
            symbol = listed.get(token)
            if token == ".":
                seen = set()
            elif symbol in ("insult", "threat"):
                # The first of these that came before in the clause.
                mark = next((mark for before, mark in (("not", "denied "), ("report", "reported "), ("target", "aimed "))
                             if before in seen), "")
                sums[mark + symbol] += 2.0 if symbol == "insult" else 1.0
            else:
                seen.add(symbol)
        assert grammar.features(" ".join(tokens)) == [log1p(v) for v in sums.values()]


def test_stems_have_no_fixed_length_or_number(spark):
    long = "unausstehlichkeit"
    insults = [f"{c}{d}bbl" for c in "bcdfghklm" for d in "aeiou"]
    rows = [(f"{w}er {long}en {w}", 1) for w in insults for _ in range(12)] + [("tree hill unausstehlicher", 0)] * 6000
    stems = toxicity.learn_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(any(stem in stems for stem in toxicity.stems_of(w)) for w in [*insults, long])
    assert toxicity.Grammar(stems).features("unausstehlicher") == toxicity.Grammar(stems).features("")


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: max(map(int, m.split("."))) < 256),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)}
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_counts_and_digests(spark, tmp_path):
    random.seed(9)
    # Made-up pieces of cards, addresses and numbers in random order.
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "a@b.co", "@", "1.2.3.4", "999.1.1.1", "+49 30 123456",
              "(030) ", " ", "é", "😀", "12", "-", ".", "\n", "x"]
    texts = [None, "", *("".join(random.choices(pieces, k=12)) for _ in range(300))]
    spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for row in personal_data.personal_data(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row["doc_id"]] or "")
        assert [row[f"n_{kind}"] for kind in personal_data.BASE] == [
            sum(k == kind for k, *_ in spans) for kind in personal_data.BASE]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_candidates_without_votes_are_no_secrets(spark):
    # Made-up keys, all of which every labeler takes for secrets, and a title in the form of one.
    keys = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(30)]
    rows = [(k, f'token = "{key}" end') for k, key in enumerate(keys)] + [(99, "see my-long-article-about-cats-2024 now")]
    found = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string"), "text").collect()
    assert {r["doc_id"]: len(r["spans"]) for r in found} == {k: int(k != 99) for k, _ in rows}


def test_passages_stay_where_they_come_first(spark):
    random.seed(11)
    blocks = ["\n".join(words(f"p{k}l{line}w", random.randint(5, 30)) for line in range(12)) for k in range(15)]
    rows, expected, seen = [], {}, set()
    for k in range(60):
        kept = all_parts = [words(f"own{k}a", 7)]
        kept = list(kept)
        for n, block in enumerate(random.choices(range(15), k=random.randint(0, 3))):
            all_parts = [*all_parts, blocks[block], words(f"own{k}b{n}c", 6)]
            kept += [*([] if block in seen else [blocks[block]]), words(f"own{k}b{n}c", 6)]
            seen.add(block)
        rows.append((k, "\n".join(all_parts)))
        expected[k] = "\n".join(kept)
    found = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_decoding_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "Some text", "x", 2)], "id long, text string, decoded string, `my col` int")
    row = bpe.decode(bpe.encode(docs, "text", bpe.default_vocabulary()), bpe.default_vocabulary()).first()
    assert (row["decoded"], row["my col"], row["text"]) == ("Some text", 2, "Some text")


def site_pages(article: str, ad: str, nav: str) -> list[tuple]:
    """Pages of a made-up site: a menu, changing adverts, a marked or plain article that some pages share, an imprint."""
    rows = []
    for k in range(60):
        story = f"<h1>Story {k // 4}</h1><p>{words(f's{k // 4}w', 40)}</p><p>All can read this.</p>"
        rows.append((k, f"https://site.example/{'ab'[k % 2]}/{k:03}", f"<body><{nav}>Home</{nav}><{nav}>About</{nav}><div {ad}>Buy {k // 8 % 3}</div>"
                     f"<{article}>{story}</{article}><section>Imprint {k % 2}</section></body>"))
    return rows


def test_neighbours_show_the_frame_without_article_tags_and_classes(spark):
    expected = {k: f"Story {k // 4}\n\n{words(f's{k // 4}w', 40)}" for k in range(60)}
    schema = "page_id long, url string, html string"
    marked = page_text.main_text(spark.createDataFrame(site_pages("article", "class='ad'", "nav"), schema)).collect()
    assert {r["page_id"]: r["text"] for r in marked} == {k: f"{text}\n\nAll can read this." for k, text in expected.items()}
    plain = page_text.main_text(spark.createDataFrame(site_pages("div", "", "span"), schema)).collect()
    assert {r["page_id"]: r["text"] for r in plain} == expected
