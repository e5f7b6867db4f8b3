"""Removes runs of lines that repeat earlier text, found by winnowing. SQL functions only.

A gram starts at each line and takes as many lines as hold `GRAM_WORDS` words. Of the grams
that start within a window of words, the one with the smallest hash is a fingerprint. So any
run of whole lines with `RUN_WORDS` words or more holds a fingerprint, wherever it stands. Each
fingerprint is joined with its first place in the corpus, and the match grows line by
line both ways, through the context that both places carry. All lines of a match go from
the later place. A match is never shorter than a gram, so short common lines stay.

The context spans `RUN_WORDS` words on either side: a longer match has further fingerprints
there, with a context of their own.

Defined results: null and blank texts stay as they are; blank lines take no part and stay;
a run repeated within a text goes as well; an empty table gives an empty result; other
columns are kept. Different texts under one id, or without one, are told apart; rows alike in
id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import read, row_key, stored

GRAM_WORDS = 40
RUN_WORDS = 50


def _alike(one: Column, two: Column) -> Column:
    """How many elements two arrays have in common from their start."""
    shorter = F.least(F.size(one), F.size(two))
    differs = F.array_position(F.zip_with(F.slice(one, 1, shorter), F.slice(two, 1, shorter),
                                          lambda a, b: a != b), True)
    return F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`gram`, `place` (id, digest of the text, line) and the lines around it of every window minimum."""
    lines = docs.select(row_key(id_col, text_col).alias("key"), F.posexplode(F.split(text_col, "\n")).alias(
        "line", "text")).select("key.*", "line", F.trim("text").alias("text")).where("text <> ''").select(
        "id", "digest", "line", F.xxhash64("text").alias("hash"),
        (F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"))
    in_order = Window.partitionBy("id", "digest").orderBy("line")
    # Rows alike in id and text give each line several times: one of each goes on.
    once = lines.withColumn("again", F.lag("line").over(in_order).eqNullSafe(F.col("line"))).where("not again").drop("again")
    placed = once.withColumn("start", F.sum("words").over(in_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("words"))
    by_word = Window.partitionBy("id", "digest").orderBy("start")
    entry = F.struct("hash", "line")
    gram = by_word.rangeBetween(0, GRAM_WORDS - 1)
    grams = placed.withColumn("gram", F.when(F.sum("words").over(gram) >= GRAM_WORDS,
                                             F.xxhash64(F.collect_list("hash").over(gram))))
    width = RUN_WORDS - GRAM_WORDS
    lowest = grams.withColumn("lowest", F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "line"))).over(
        by_word.rangeBetween(0, width)))
    around = lowest.select(
        "id", "digest", "line", "gram", F.collect_list("lowest.line").over(by_word.rangeBetween(-width, 0)).alias("chosen"),
        F.collect_list(entry).over(by_word.rangeBetween(-RUN_WORDS, -1)).alias("before"),
        F.collect_list(entry).over(by_word.rangeBetween(0, GRAM_WORDS + RUN_WORDS)).alias("after"))
    return around.where("gram is not null and array_contains(chosen, line)").select(
        "gram", F.struct("id", "digest", "line").alias("place"), F.reverse("before").alias("before"), "after")


def repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`key` (of `row_key`), `lines`: numbers of the lines that repeat an earlier place, in order."""
    found = stored(fingerprints(docs, id_col, text_col), "line-fingerprints")
    first = found.groupBy("gram").agg(F.min("place").alias("first"), F.count("*").alias("places")).where(
        "places > 1").select("gram", "first")
    sources = found.join(first, "gram").where("place = first").select(
        "gram", "first", F.col("before.hash").alias("first_before"), F.col("after.hash").alias("first_after"))
    matches = found.join(sources, "gram").where("place > first")
    gone = F.concat(
        F.slice("before.line", F.lit(1), _alike(F.col("before.hash"), F.col("first_before"))),
        F.slice("after.line", F.lit(1), _alike(F.col("after.hash"), F.col("first_after"))))
    return matches.select(F.struct("place.id", "place.digest").alias("key"), F.explode(gone).alias("line")).groupBy("key").agg(
        F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`docs` with the repeated lines taken out of the text, and `lines_removed`."""
    repeats = repeated_lines(docs, id_col, text_col).select(
        F.col("key").alias("_repeats_key"), F.col("lines").alias("_repeats"))
    lines = F.split(F.col(text_col), "\n")
    # The kept stretches lie between each two neighbours of -1, the removed lines and the end.
    bounds = F.zip_with(F.concat(F.array(F.lit(-1)), "_repeats"), F.concat("_repeats", F.array(F.size(lines))),
                        lambda a, b: F.struct((a + 2).alias("start"), (b - a - 1).alias("size")))
    kept = docs.join(repeats, row_key(id_col, text_col) == F.col("_repeats_key"), "left").withColumn(
        "_kept", F.when(F.col("_repeats").isNotNull(), bounds)).withColumn("_lines", F.when(
            F.col("_repeats").isNotNull(), lines))
    text = F.array_join(F.flatten(F.transform(F.filter("_kept", lambda k: k["size"] > 0), lambda k: F.slice(
        F.col("_lines"), k["start"], k["size"]))), "\n")
    return kept.select(*[F.coalesce(text, F.col(c)).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"],
                       F.coalesce(F.size("_repeats"), F.lit(0)).alias("lines_removed"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that repeat earlier ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, "doc_id", "text")


def first_occurrences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with repeated line runs taken out, in the columns they came in."""
    clean = without_repeats(docs, "doc_id", "text")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
