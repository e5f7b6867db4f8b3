"""Toxicity scores from a weighted finite-state grammar over clauses.

The words of a clause are read as symbols: insult, threat, target, negation, reported
speech. Small transducers rewrite them by what came before in the clause: a denied insult
isn't an insult, a quoted one counts by its own weight, one aimed at somebody by another.
They are composed into one machine that reads each clause once. A text's features are the
sums of the symbols that come out; a logistic model turns them into a score.

Insults are learned from labelled texts, as stems that are far more frequent in toxic ones. A
stem is a whole word or one without an ending, whatever its length, so inflected forms and any
language are covered. At most `TRAINING_ROWS` labelled rows are used for learning, which also
bounds the number of stems; every text is scored in full.

Defined results: a null or empty text has no matches and gets the score of such texts;
repeated rows keep their rows; without labels of both kinds all texts get the share of toxic
labels as their score; an empty table gives an empty result; other columns stay as they are, but a
column named `score` is replaced by the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read

TRAINING_ROWS = 20_000
#: Letters that a stem has at least, and that the ending after it has at most.
STEM_CHARS = 3
ENDING_CHARS = 5
THRESHOLD = 0.3

#: Words of the closed classes, in the languages of the corpora at hand.
WORDS = {
    "threat": "kill hurt destroy burn shoot stab beat punish töten töte tötet tuer tue tuez tué matar mata maten",
    "target": "you your he him she her they them these people du dich ihr euch tu toi vous te usted ustedes",
    "not": "not no never neither nor isn aren wasn don doesn nicht kein keine nie pas jamais ni nunca",
    "report": "said says say wrote called calls claimed quoted alleged sagte schrieb nannte dit écrit dijo escribió",
}
CLASSES = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
_VERB_ENDING = re.compile("(?:s|ed|en|ing|er|ers)$")
_TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_ENDS = frozenset(".!?;:\n")

#: A transducer: (state, symbol read) -> (next state, symbol written). Without an entry the
#: state stays and the symbol passes.
Transducer = dict[tuple[int, str], tuple[int, str]]
SYMBOLS = ["insult", "threat", "target", "not", "report"]


def marks_after(trigger: str, prefix: str, symbols: list[str]) -> Transducer:
    """Puts `prefix` before each of the symbols once `trigger` has been read in the clause."""
    return {(0, trigger): (1, trigger)} | {(1, s): (1, f"{prefix} {s}") for s in symbols}


def compose(first: Transducer, second: Transducer, symbols: list[str]) -> Transducer:
    """One transducer that does what `second` does with the output of `first`."""
    sizes = [max((s for s, _ in t.values()), default=0) + 1 for t in (first, second)]
    arcs = {}
    for one in range(sizes[0]):
        for two in range(sizes[1]):
            for symbol in symbols:
                to_one, middle = first.get((one, symbol), (one, symbol))
                to_two, out = second.get((two, middle), (two, middle))
                arcs[one * sizes[1] + two, symbol] = (to_one * sizes[1] + to_two, out)
    return arcs


HITS = ["insult", "threat"]
GRAMMAR = compose(compose(marks_after("not", "denied", HITS), marks_after("report", "reported", HITS), SYMBOLS),
                  marks_after("target", "aimed", HITS), SYMBOLS)
FEATURES = sorted({out for _, out in GRAMMAR.values() if out.split()[-1] in HITS})


def stems_of(word: str) -> list[str]:
    """The word and its beginnings without an ending, longest first."""
    return [word[:k] for k in range(len(word), max(STEM_CHARS, len(word) - ENDING_CHARS) - 1, -1)]


def closed_class(word: str) -> str | None:
    """The class of a listed word, or of a listed threat in another form."""
    if word in CLASSES:
        return CLASSES[word]
    base = _VERB_ENDING.sub("", word)
    # The last letter may be doubled before the ending.
    forms = {base, base[:-1] if base[-2:-1] == base[-1:] else base}
    return "threat" if any(CLASSES.get(form) == "threat" for form in forms) else None


class Grammar:
    """The composed machine with a learned insult lexicon."""

    def __init__(self, stems: dict[str, float]):
        self.stems, self.known = stems, {}

    def _symbol(self, word: str) -> tuple[str, float] | None:
        for stem in stems_of(word):
            if stem in self.stems:
                return "insult", self.stems[stem]
        return (symbol, 1.0) if (symbol := closed_class(word)) else None

    def features(self, text: str | None) -> list[float]:
        """Summed weights of what the grammar writes for each clause."""
        tokens = _TOKENS.findall((text or "").lower())
        if len(self.known) > 200_000:
            self.known.clear()
        for word in set(tokens).difference(self.known):
            self.known[word] = self._symbol(word)
        state, sums = 0, dict.fromkeys(FEATURES, 0.0)
        for token in tokens:
            if token in _ENDS:
                state = 0
            elif found := self.known[token]:
                state, out = GRAMMAR[state, found[0]]
                if out in sums:
                    sums[out] += found[1]
        return [math.log1p(v) for v in sums.values()]


def learn_stems(texts: DataFrame) -> dict[str, float]:
    """Stems that mark toxic texts, with their log odds, from `text` and `toxic`.

    A stem is taken if chance alone would hardly give its share of toxic texts; one that a
    longer stem explains as well, with fewer clean texts, is left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(_TOKENS.findall((text or "").lower()))
                seen[toxic].update({stem for w in words if len(w) >= STEM_CHARS for stem in stems_of(w)})
            yield pd.DataFrame([(s, n, seen[0][s]) for s, n in seen[1].items()], columns=["stem", "bad", "fine"])
            yield pd.DataFrame([(s, 0, n) for s, n in seen[0].items() if s not in seen[1]],
                               columns=["stem", "bad", "fine"])

    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad_texts, fine_texts = sizes.get(1, 0), sizes.get(0, 0)
    if not bad_texts or not fine_texts:
        return {}
    odds = F.log((F.col("bad") + 0.5) / (bad_texts + 1)) - F.log((F.col("fine") + 0.5) / (fine_texts + 1))
    counted = texts.mapInPandas(count, "stem string, bad long, fine long").groupBy("stem").agg(
        F.sum("bad").alias("bad"), F.sum("fine").alias("fine")).withColumn("odds", odds)
    # Chance level: a stem in `bad` toxic texts and no other has probability share^bad.
    enough = math.log(1e6) / -math.log(bad_texts / (bad_texts + fine_texts))
    rows = counted.where((F.col("bad") - 3 * F.col("fine") >= enough) & (F.col("odds") > 2)).collect()
    counts = {r["stem"]: (r["bad"], r["fine"]) for r in rows}
    covered = {part for s, (bad, fine) in counts.items() for part in stems_of(s)[1:]
               if part in counts and bad >= 0.9 * counts[part][0] and fine < counts[part][1]}
    return {r["stem"]: float(r["odds"]) for r in rows if r["stem"] not in covered}


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights, the constant last, by Newton steps on the penalised likelihood."""
    x = np.column_stack((features, np.ones(len(features))))
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def held_out(doc_id: str) -> Column:
    """Documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def _feature_udf(stems: dict[str, float]):
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        grammar = Grammar(stems)
        return texts.map(grammar.features, na_action=None)

    return features


def _scored(docs: DataFrame, labels: DataFrame, known: DataFrame | None) -> DataFrame:
    """Every document as `row`, and its `score`."""
    chosen = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(
        ~held_out("doc_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = (known if known is not None else docs).select("doc_id", "text")
    # At most TRAINING_ROWS ids, so they may be broadcast.
    training = texts.join(F.broadcast(chosen), "doc_id")
    fitting = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(3)) == 0
    stems = learn_stems(training.where(~fitting).select("text", "toxic"))
    features = _feature_udf(stems)
    sample = training.where(fitting).select(features("text").alias("x"), "toxic").toPandas()
    shares = sample["toxic"].to_numpy(np.float64)
    if len(set(shares)) == 2:
        weights = fit_logistic(np.stack(sample["x"].to_list()), shares)
    else:
        share = (shares.sum() + 1) / (len(shares) + 20)
        weights = np.array([0.0] * len(FEATURES) + [math.log(share / (1 - share))])
    terms = [F.lit(float(w)) * F.col("x")[k] for k, w in enumerate(weights[:-1])]
    total = sum(terms, F.lit(float(weights[-1])))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), features("text").alias("x")).select(
        "row", (1 / (1 + F.exp(-total))).alias("score"))


def score(docs: DataFrame, labels: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """`docs` with a `score` from 0 to 1, learned from `labels` (doc_id, toxic) over the
    texts in `known` (default: `docs`)."""
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "score"]
    return _scored(docs, labels, known).select(*columns, "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return score(docs, read(spark, data_dir, "labels")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't judged toxic."""
    return _scored(docs, read(spark, data_dir, "labels"), None).where(F.col("score") < THRESHOLD).select("row.*")
