"""Corpus operators against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerline.llm import (
    bpe,
    chat_format,
    components,
    decontamination,
    embedding_links,
    line_dedup,
    page_text,
    personal_data,
    pieces,
    simhash,
    toxicity,
)

TEXTS = [None, "", "  \n ", "one", "One two", "a b c d e f g", "a b c d e f g", "a b c d e f g h",
         "Ünïcode 日本 🙂 text\nwith lines", "x" * 70_000, "word " * 9_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "kept") for k, t in enumerate(TEXTS)], "doc_id long, text string, id string")


def words(stem: str, count: int) -> str:
    return " ".join(f"{stem}{k}" for k in range(count))


def test_simhash_matches_a_bitwise_count():
    for text in TEXTS[:9]:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(tokens[k:k + 3]) for k in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == expected


def test_simhash_links_match_all_pairs(spark):
    random.seed(5)
    seeds = [random.getrandbits(64) for _ in range(40)]
    prints = sorted({s ^ sum(1 << b for b in random.sample(range(64), k % 4)) for s in seeds for k in range(12)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = components.component_roots(simhash.close_links(
        spark.createDataFrame([(f,) for f in signed], "fp long"), 2), "a", "b").collect()
    roots = dict.fromkeys(signed) | {r["node"]: r["root"] for r in found}
    bits = np.array(prints, np.uint64)
    left, right = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2)
    whole = components.local_roots(left, right, len(bits))
    groups = {}
    for value, root in zip(signed, whole, strict=True):
        groups.setdefault(root, set()).add(value)
    mine = {}
    for value, root in roots.items():
        mine.setdefault(value if root is None else root, set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, mine.values()))


def test_simhash_of_odd_texts_and_of_no_rows(spark, docs):
    found = {r["id"]: r for r in simhash.near_duplicates(docs, "doc_id", "text", 3, 2).collect()}
    assert len(found) == len(TEXTS)
    assert found[0]["fp"] == found[1]["fp"] == found[2]["fp"] == 0
    assert found[6]["component_id"] == 5
    assert simhash.near_duplicates(docs.where("false"), "doc_id", "text", 3, 2).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b").repartition(20)
    found = components.component_roots(chain, "a", "b").collect()
    assert sorted(r["node"] for r in found) == list(range(1, 301)) and {r["root"] for r in found} == {0}


def test_encoding_equals_the_tokenizers_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = bpe.default_vocabulary()
    encoded = bpe.decode(bpe.encode(docs, "text", vocabulary, piece_chars=1000), vocabulary)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        assert np.frombuffer(rows[k]["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert rows[k]["decoded"] == (text or "")


def test_one_worker_encodes_and_decodes(docs):
    vocabulary = bpe.default_vocabulary()
    apart = bpe.decode(bpe.encode(docs, "text", vocabulary, piece_chars=1000), vocabulary)
    at_once = bpe.encode(docs, "text", vocabulary, piece_chars=1000, decoded=True).select(*apart.columns)
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, apart.collect()))
    digests = bpe.round_trip_digests(docs, "doc_id", "text", vocabulary)
    # Long texts take more steps; those that are encoded where they lie pass through Python once.
    plan = digests._jdf.queryExecution().optimizedPlan().toString()
    short = plan.split("Join")[0]
    assert "MapInPandas" not in plan and short.count("ArrowEvalPython") == 1


def test_pieces_of_a_cut_text_join_exactly():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.Codec(bpe.default_vocabulary())
    random.seed(1)
    parts = ["a" * 40, "ab", "'", "'re", " ", "  ", "\n", "é", "日本", "12", "!!", "---", "🙂", "the", "<|endoftext|>"]
    for alphabet in (parts, ["a"], ["-", "'"], list("0123456789abcdef"), ["日", "本", "語"]):
        for _ in range(60):
            text = "".join(random.choice(alphabet) for _ in range(random.choice([5, 80, 700])))
            ids = bpe.assemble(codec, [(codec.encode(p), clean) for p, clean in bpe.cut(text, random.choice([7, 50, 200]))])
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_piece_counts_match_greedy_matching(docs):
    vocabulary = pieces.byte_pieces(bpe.default_vocabulary())
    known, longest, counter = set(vocabulary), max(map(len, vocabulary)), pieces.PieceCounter(vocabulary)
    random.seed(2)
    for _ in range(2000):
        word, count = b"".join(random.choice(vocabulary) for _ in range(random.randint(1, 5))), 0
        rest = word
        while rest:
            rest = rest[next(k for k in range(min(longest, len(rest)), 0, -1) if rest[:k] in known):]
            count += 1
        assert counter.count(word) == count
    assert pieces.count_pieces(docs, "doc_id", "text", bpe.default_vocabulary()).count() == len(TEXTS)


def test_chat_turns_round_trip(spark):
    # Made-up turns; some hold control marks of chat models.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<\\|im_end|>"), (1, 2, None, None),
             (2, 0, "odd\nrole\\", "text"), (None, 0, "assistant", "no id")]
    rows = chat_format.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    back = {(r["conv_id"], *chat_format.parse_turn(r["formatted"])) for r in rows}
    assert back == {(c, r or "", t or "") for c, _, r, t in turns}
    for r in rows:
        assert chat_format.unescape(r["formatted"][r["text_start"]:r["text_end"]]) == chat_format.parse_turn(r["formatted"])[1]
        assert r["rewritten"] == 0


def test_a_template_that_rewrites_history_is_noticed(spark):
    def forgetful(turns):
        return "".join(f"[{r}]{t if k + 1 == len(turns) else t[:2]};" for k, (r, t) in enumerate(turns))

    turns = spark.createDataFrame([(1, 0, "user", "hello"), (1, 1, "assistant", "hi")],
                                  "conv_id long, turn long, role string, text string")
    assert [r["rewritten"] > 0 for r in chat_format.format_turns(turns, forgetful).collect()] == [False, True]


def test_a_template_sees_long_conversations_from_the_first_turn(spark):
    # Made-up turns, and a template that puts the system prompt before the last user turn.
    def moving(turns):
        assert turns[0][0] == "system"
        last = max((k for k, (role, _) in enumerate(turns) if role == "user"), default=0)
        return "".join(f"{turns[0][1] if k == last else ''}[{role}]{text if k else ''};"
                       for k, (role, text) in enumerate(turns))

    talk = [("system", "Be brief."), *((("user", "assistant")[k % 2], f"turn {k}") for k in range(24))]
    frame = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(talk)],
                                  "conv_id long, turn long, role string, text string")
    shown = ""
    for k, row in enumerate(chat_format.format_turns(frame, moving).collect()):
        longer = moving(talk[:k + 1])
        same = len(os.path.commonprefix([shown, longer]))
        assert (row["formatted"], row["rewritten"]) == (longer[same:], len(shown) - same)
        assert row["formatted"][row["text_start"]:row["text_end"]] == talk[k][1]
        shown = longer


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.com_x@d.com", "x@y.z.", "1.2.3.4.5.6.7.8 300.1.1.1", "😀 é a@b.co 4111 1111 1111 1111 +1 (017) 555-7713",
             "", None, "+12+3456789012", "0255.1.1.1 1.2.3", "\n+49 123 456 789\n", "1" * 20_000, "a.b-" * 5_000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in personal_data.find(frame, "text").collect():
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, (row["text"] or "")[:15_000])
                        if kind != "ip" or max(map(int, m[0].split("."))) < 256]
            if kind == "phone":
                expected = [(a, b) for a, b in expected if 9 <= sum(c.isdigit() for c in row["text"][a:b]) <= 15]
            assert [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == kind] == expected
    card = personal_data.find(frame.where("doc_id = 3"), "text").first()["spans"]
    assert [(s["start"], s["end"]) for s in card if s["kind"] == "card"] == [(11, 30)]


def test_a_secret_may_begin_with_many_letters(spark):
    # Made-up secret; its first digit comes late.
    secret = "Abcdefghij" * 6 + "1234567890" * 2
    frame = spark.createDataFrame([(1, f"token = {secret} end"), (2, "x" * 200_000)], "doc_id long, text string")
    weights = {kind: [1.0, 1.0, 1.0, -1.5] for kind in personal_data.JUDGED}
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] == "secret"]
             for r in personal_data.find(frame, "text", weights).collect()}
    assert spans == {1: [("secret", 8, 8 + len(secret))], 2: []}


def test_labelers_that_agree_are_trusted():
    posterior = personal_data.estimate({(1, 1, 1): 50, (1, 1, 0): 40, (0, 0, 1): 100, (0, 0, 0): 100})
    assert posterior[1, 1, 0] > 0.9 > 0.1 > posterior[0, 0, 1]


def test_repeated_runs_go_and_short_ones_stay(spark):
    passage, short = words("p", 60), words("s", 12)
    small = "\n".join(words(c, 15) for c in "uvwx")
    texts = [f"start\n{passage}\nend\n{short}", f"other\n{passage}\n\n{short}", small, f"head\n{small}\ntail", None, ""]
    frame = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, lines long")
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(frame, "doc_id", "text").collect()}
    assert found == {0: texts[0], 1: f"other\n\n{short}", 2: small, 3: "head\ntail", 4: None, 5: ""}


def test_edited_passages_are_found(spark):
    items = [(k, words(f"item{k}w", 30)) for k in range(20)]
    index, hits = decontamination.Index(items), 0
    random.seed(4)
    for item_id, text in items * 5:
        copy = text.split()
        for _ in range(5):
            copy[random.randrange(len(copy))] = "changed"
        hits += [m[1] for m in index.matches([f"{words('a', 40)} {' '.join(copy)} {words('b', 40)}"])] == [item_id]
    assert hits >= 95
    frames = [spark.createDataFrame(r, s) for r, s in (
        ([(1, None), (2, ""), (3, f"x {items[3][1].upper()}!")], "doc_id long, text string"),
        ([*items, (99, None)], "item_id long, text string"))]
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(*frames).collect()] == [(3, 3)]
    assert decontamination.find_passages(frames[0], frames[1].where("false")).count() == 0


@pytest.mark.parametrize("short", [1, 5])
def test_a_short_item_does_not_hide_edits_in_long_ones(short):
    items = [(0, words("short", short)), *((k, words(f"item{k}w", 50)) for k in range(1, 101))]
    index = decontamination.Index(items)
    for edit in (lambda w: ["new"] * 10 + w[10:], lambda w: w[10:], lambda w: w[:40], lambda w: w[:40] + ["new"] * 10,
                 lambda w: w[:20] + w[30:]):
        texts = [" ".join(edit(text.split())) for _, text in items[1:]]
        assert sum(m[1] == m[0] + 1 for m in index.matches(texts)) >= 97
        inside = [f"{words('a', 40)} {text} {words('b', 40)}" for text in texts]
        assert sum(m[1] == m[0] + 1 for m in index.matches(inside)) >= 97


def test_embedding_links_match_all_pairs(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.standard_normal((30, 16))
    near = (centres[:, None, :] + 0.15 * random_numbers.standard_normal((30, 6, 16))).reshape(-1, 16)
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate((near, near[:20])))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [None] * 16)]
    found = {r["id"]: r for r in embedding_links.near_duplicates(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), "vec_id", "embedding").collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[k]["n_links"] for k, _ in rows])
    assert (got <= expected).all() and got.sum() >= 0.9 * expected.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k, _ in odd)


def test_page_text_keeps_the_article():
    html = ("<body><nav>menu</nav><article><h1>Title &amp; more</h1><p><b>One<br>line<p class='ad'>buy<p>two"
            "<section id=comments><p>me too</section><script>'</p>'</script></article><footer>f</footer>")
    assert [line for line, *_ in page_text.page_lines(html)] == ["Title & more", "One line", "two"]
    named = ("<form id='aspnetForm'><nav>menu</nav><article><h2 id='related-work'>Related</h2><section id='social-policy'>"
             "<p class='share-price'>Price</p></section><div class='share-buttons'>no</div><form>no</form></article></form>")
    assert [line for line, *_ in page_text.page_lines(named)] == ["Related", "Price"]
    assert [line for line, *_ in page_text.page_lines("<form><p>The whole page</p></form><p>Note</p>")] == ["The whole page", "Note"]
    assert page_text.page_lines(None) == page_text.page_lines("") == []


def test_lines_shared_with_the_neighbour_go(spark):
    pages = [(1, "http://h.example/a/1", "<div>Site name</div><div>First text</div><div>All rights</div>"),
             (2, "http://h.example/a/2", "<div>Site name</div><div>Second text</div><div>All rights</div>"), (3, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r["page_id"]: r["text"] for r in page_text.main_text(frame).collect()}
    assert found == {1: "First text", 2: "Second text", 3: ""}


def test_shared_lines_are_a_longest_common_subsequence():
    assert len(page_text.shared_lines(list("ABA"), list("BA"))) == 2
    random.seed(8)
    for _ in range(500):
        own, other = (random.choices("ABCD", k=random.randrange(12)) for _ in range(2))
        lengths = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
        for i, line in enumerate(own):
            for j, partner in enumerate(other):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if line == partner else max(lengths[i][j + 1], lengths[i + 1][j])
        chosen = sorted(page_text.shared_lines(own, other))
        rest = iter(other)
        assert len(chosen) == lengths[-1][-1] and all(own[at] in rest for at in chosen)


def test_page_text_does_not_depend_on_the_number_of_tasks(spark):
    rows = [(k, f"http://a.org/n/{k:02}", f"<p>Site name</p><p>Story {k}</p><p>Imprint</p>") for k in range(40)]
    frame = spark.createDataFrame([*rows, (None, None, None)], "page_id long, url string, html string").repartition(3)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", merging)}
    try:
        spark.conf.set(merging, "false")
        for tasks in (1, 7, 60):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            found = sorted((r["page_id"] or 0, r["text"]) for r in page_text.main_text(frame).collect())
            assert found == sorted([(0, ""), *((k, f"Story {k}") for k in range(40))])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_toxicity_is_learned_and_clauses_count(spark):
    random.seed(6)
    rows = [(k, " ".join(random.choice(["tree", "lake", "hill", "road"]) for _ in range(30))
             + (" grobblest you. " if k % 4 == 0 else "."), int(k % 4 == 0)) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).join(docs.drop("text"), "doc_id")
    hidden = scored.where(toxicity.held_out("doc_id")).collect()
    assert all((r["score"] >= toxicity.THRESHOLD) == bool(r["toxic"]) for r in hidden)
    grammar = toxicity.Grammar({"grobb": 2.0})
    seen = dict(zip(toxicity.FEATURES, grammar.features("He is not grobby. grobby"), strict=True))
    assert seen["insult"] > 0 and sum(v > 0 for v in seen.values()) == 2
    unlabelled = toxicity.score(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("false"))
    assert unlabelled.select("score").distinct().count() == 1


@pytest.fixture(scope="module")
def unruly(spark):
    """Documents, made up for the tests, with null and repeated ids, whole rows twice and columns named like the library's."""
    long, other = words("long", 9_000), words("other", 9_000)
    texts = [(1, long), (1, other), (1, other), (None, words("n", 80)), (None, words("m", 80)), (3, None), (3, ""),
             (4, words("n", 80)), (5, f"{words('q', 9)}\n{words('m', 80)}")]
    return spark.createDataFrame([(k, t, None, "web", len(t or ""), 0, "x", "y", "s", "d", 1) for k, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long, ids int, key string, "
                                 "gram string, score string, decoded string, `my col` int")


def texts_of(frame):
    return sorted(((r["doc_id"] or 0, r["text"] or "") for r in frame.collect()), key=str)


def test_stages_tell_rows_apart_whose_ids_repeat(spark, unruly):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    everything = texts_of(unruly)
    assert texts_of(toxicity.without_toxic(spark, unruly, folder)) == everything
    assert texts_of(decontamination.without_passages(spark, unruly, folder)) == everything
    without = texts_of(line_dedup.first_occurrences(spark, unruly, folder))
    assert without == sorted(((k, "" if k == 4 else words("q", 9) if k == 5 else t) for k, t in everything), key=str)
    single = texts_of(simhash.one_per_group(spark, unruly, folder))
    assert single == sorted({(k, t) for k, t in everything if k != 4 and t}
                            | {(3, "")}, key=str)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encoded_documents(spark, unruly, folder)
    assert texts_of(encoded) == everything
    for r in encoded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(r["text"] or "", add_special_tokens=False).ids
    for stage in (toxicity.without_toxic, line_dedup.first_occurrences, simhash.one_per_group,
                  decontamination.without_passages, bpe.encoded_documents):
        assert stage(spark, unruly.where("false"), folder).count() == 0


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (None, [1.0, 0.01]), (None, [1.0, 0.02]), (2, [1.0, 0.03]), (2, [1.0, 0.03])]
    found = embedding_links.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                            "vec_id", "embedding").collect()
    assert sorted((r["id"] or 0, r["n_links"], r["component_id"]) for r in found if r["id"]) == [(1, 2, 1), (2, 2, 1), (2, 2, 1)]
    assert [r["n_links"] for r in found if r["id"] is None] == [0, 0]
