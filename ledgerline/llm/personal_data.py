"""Personal data in whole texts, with the exact place of every span. SQL functions only.

Four kinds follow fixed rules (email, ip, card, phone). Further kinds have no sure rule:
their candidates are judged by labelers that look at the shape (a pattern), at the words
before (a gazetteer) and at the marks around (the context). How reliable each labeler is
follows from how they agree over the whole corpus, by expectation-maximisation on the
counts of vote patterns. The posteriors then train the classifier that decides on spans. It sees
the votes and traits of the span itself, and also learns that a candidate without any vote is none,
so that it can say no where all labelers agree on most candidates. Votes and traits are yes or no, so
the counts have 2^n rows for n of them, whatever the input.

Everything about a text happens in its own row: nothing is shuffled but those counts.

Defined results: a null text counts as empty; texts without matches have empty lists;
repeated rows keep their rows; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read

#: Patterns of the fixed kinds. Repetitions don't give back what they took, and runs are only
#: entered at their start, so long runs of one kind of character take linear time.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters without which a text has no match, to pass over most texts at once.
NEEDED = {"email": "@", "phone": "[+]"}
#: Candidates of the judged kinds.
JUDGED = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
    "local_phone": r"(?<![0-9+(-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
KINDS = [*BASE, *JUDGED]
CONTEXT_CHARS = 24
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Words that announce a judged span.
GAZETTEER = {
    "secret": r"(?i)\b(?:token|secret|password|passwd|api[_ -]?key|key|auth|bearer|credential)\b",
    "local_phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|teléfono|téléphone|telefon)\b",
}
LABELERS = ["shape", "gazetteer", "context"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number of up to 19 digits is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        twice = F.when(place % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + twice
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    digits = _digits(text)
    if kind == "ip":
        return text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(kind: str) -> Column:
    """Matches of a kind with start, end and the text around, from the columns that
    hold the text's matches and the pieces between them."""
    found, pieces = F.col(f"{kind}_found"), F.col(f"{kind}_pieces")
    nothing = F.array().cast("array<struct<start:int,end:int,text:string,before:string,after:string>>")

    def place(done: Column, at: Column) -> Column:
        gap, text = F.get(pieces, at), F.get(found, at)
        start = done["at"] + F.length(gap)
        end = start + F.length(text)
        span = F.struct(start.alias("start"), end.alias("end"), text.alias("text"),
                        F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
                        F.left(F.get(pieces, at + 1), F.lit(CONTEXT_CHARS)).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
                        place, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(nothing)


def _located(docs: DataFrame, text_col: str, patterns: dict[str, str]) -> DataFrame:
    """`docs` with one array column of located matches for each pattern."""
    text, none = F.coalesce(F.col(text_col), F.lit("")), F.array().cast("array<string>")
    found = docs.select("*", *[F.when(text.rlike(NEEDED.get(kind, "[0-9]")), F.regexp_extract_all(
        text, F.lit(pattern), F.lit(0))).otherwise(none).alias(f"{kind}_found") for kind, pattern in patterns.items()])
    split = found.select("*", *[F.when(F.size(f"{kind}_found") > 0, F.split(text, pattern, -1)).alias(f"{kind}_pieces")
                                for kind, pattern in patterns.items()])
    return split.select(*docs.columns, *[_matches(kind).alias(kind) for kind in patterns])


def _votes(kind: str, span: Column) -> list[Column]:
    """The labelers' votes on a candidate, in the order of `LABELERS`."""
    text = span["text"]
    if kind == "secret":
        letters = F.length(F.regexp_replace(text, "[^0-9]", "")) * 10
        shape = text.rlike("^[0-9a-fA-F]+$") | ((letters >= F.length(text)) & text.rlike("[A-Z]") & text.rlike("[a-z]"))
        marks = span["before"].rlike("[=:][ ]?[\"']?$") | (span["before"].rlike("[\"'`]$") & span["after"].rlike("^[\"'`]"))
    else:
        shape = text.rlike(r"^\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$|^[0-9]{3}-[0-9]{3}-[0-9]{4}$")
        marks = ~span["before"].rlike(r"[0-9$€£#/][ ]?$") & ~span["after"].rlike(r"^[ ]?[0-9%$€£]")
    return [shape, span["before"].rlike(GAZETTEER[kind]), marks]


def _traits(kind: str, text: Column) -> list[Column]:
    """What a candidate looks like, apart from the labelers' tests."""
    if kind == "secret":
        return [F.length(_digits(text)) * 5 >= F.length(text), text.rlike("[A-Z]") & text.rlike("[a-z]"),
                text.rlike("[a-z]{3,}[_-][a-z]{2,}"), F.length(text) >= 32]
    return [text.startswith("("), text.contains(".")]


def estimate(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Posterior that a candidate is real, for every vote pattern.

    Each labeler has a hit rate and a false-alarm rate; both classes start from the majority
    vote, and weak priors keep rates off 0 and 1 where there are few candidates.
    """
    size = len(next(iter(counts), ()))
    posterior = {v: 0.9 if 2 * sum(v) > size else 0.1 for v in counts}
    for _ in range(rounds):
        real = sum(n * posterior[v] for v, n in counts.items())
        other = sum(counts.values()) - real
        share = (real + 1) / (real + other + 2)
        hits = [(sum(n * posterior[v] for v, n in counts.items() if v[k]) + 4) / (real + 5) for k in range(size)]
        alarms = [(sum(n * (1 - posterior[v]) for v, n in counts.items() if v[k]) + 1) / (other + 5)
                  for k in range(size)]
        for votes in counts:
            odds = math.log(share / (1 - share)) + sum(
                math.log(h / a) if vote else math.log((1 - h) / (1 - a))
                for vote, h, a in zip(votes, hits, alarms, strict=True))
            posterior[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return posterior


Seen = tuple[tuple[int, ...], tuple[int, ...]]


def train(counts: dict[Seen, int], votes: int = len(LABELERS), steps: int = 100) -> list[float]:
    """Weights of a logistic span classifier on votes and traits, the constant last.

    The posteriors of `estimate` are its soft labels. Each candidate has a counterpart with the same
    traits and no votes, which is known to be none.
    """
    by_vote: dict[tuple[int, ...], int] = {}
    for (vote, _), n in counts.items():
        by_vote[vote] = by_vote.get(vote, 0) + n
    posterior = estimate(by_vote)
    traits = max((len(t) for _, t in counts), default=0)
    examples = [((1,) * votes + (0,) * traits, 1.0, 1.0), ((0,) * (votes + traits), 0.0, 1.0)]
    for (vote, trait), n in counts.items():
        examples += [((*vote, *trait), posterior[vote], float(n)), ((0,) * votes + trait, 0.0, float(n))]
    x = [(*inputs, 1) for inputs, _, _ in examples]
    total, weights = sum(n for *_, n in examples), [0.0] * (votes + traits + 1)
    for _ in range(steps * 20):
        slope = [-0.001 * w for w in weights]
        for inputs, (_, label, n) in zip(x, examples, strict=True):
            p = 1 / (1 + math.exp(-sum(w * i for w, i in zip(weights, inputs, strict=True))))
            for k, i in enumerate(inputs):
                slope[k] += n / total * (label - p) * i
        weights = [w + s for w, s in zip(weights, slope, strict=True)]
    return weights


def _ballots(kind: str) -> Column:
    return F.transform(kind, lambda span: F.struct(F.lit(kind).alias("kind"), F.array(
        *[vote.cast("int") for vote in _votes(kind, span)]).alias("votes"), F.array(
        *[trait.cast("int") for trait in _traits(kind, span["text"])]).alias("traits")))


def learn(docs: DataFrame, text_col: str) -> dict[str, list[float]]:
    """Classifier weights of every judged kind, from the candidates in all texts."""
    candidates = _located(docs.select(F.col(text_col).alias("text")), "text", JUDGED)
    voted = candidates.select(F.explode(F.concat(*[_ballots(kind) for kind in JUDGED])).alias("c"))
    counts: dict[str, dict] = {kind: {} for kind in JUDGED}
    for row in voted.groupBy("c.kind", "c.votes", "c.traits").count().collect():
        counts[row["kind"]][tuple(row["votes"]), tuple(row["traits"])] = row["count"]
    return {kind: train(found) for kind, found in counts.items()}


def _kept(kind: str, weights: dict[str, list[float]]) -> Column:
    """The matches of a kind that pass its rule or its classifier."""
    def judge(span: Column) -> Column:
        if kind in BASE:
            return _valid(kind, span["text"])
        *each, constant = weights[kind]
        seen = [*_votes(kind, span), *_traits(kind, span["text"])]
        # Without candidates to learn from there are no traits' weights.
        return sum((w * v.cast("int") for w, v in zip(each, seen, strict=False)), F.lit(constant)) > 0

    return F.transform(F.filter(kind, judge), lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), span["end"].alias("end"),
        F.lit(kind).alias("kind")))


def find(docs: DataFrame, text_col: str, weights: dict[str, list[float]] | None = None) -> DataFrame:
    """`docs` with `spans`: kind, start and end (in code points, end exclusive) of all
    personal data, by start and then by kind in the order of `KINDS`."""
    weights = weights or learn(docs, text_col)
    located = _located(docs, text_col, {**BASE, **JUDGED})
    return located.select(*docs.columns, F.array_sort(F.concat(*[_kept(kind, weights) for kind in KINDS])).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find(read(spark, data_dir, "documents").select("doc_id", "text"), "text")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE))
    return found.select(
        "doc_id", *[_count(kind) for kind in BASE],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
