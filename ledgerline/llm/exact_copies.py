"""Exact copies of documents by radix partitioning: texts are split by successive runs of characters.

Texts are taken with their length in front. All documents start in one part. Every pass splits each
part by the next digit of its texts, a run of characters 16 times as long as the last one, so no text
needs many passes; the first digit is the length and a short head. A document that is alone in its
part is done, and so is a part whose texts have ended: its documents are equal in every character.
Texts themselves are compared, never digests of them.

The first pass only sends those heads through the cluster. Equal digits are counted
within each task before they are shuffled, so a text on a third of all rows costs a row a task. Only
documents that still share their part are written between passes, to the shared work folder.

Defined results: a null text counts as empty; texts are equal when they are identical after
lower-casing A-Z; of equal texts the row with the largest id stays (nulls are smallest), and exactly
one of the rows that repeat that id. An empty table gives an empty result. Documents travel whole in
one column, so their other columns may have any names.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read, stored

#: Characters of the first digit, and how many times longer each digit is than the one before.
FIRST_DIGIT = 64
GROWTH = 16


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_copies(docs: DataFrame, id_col: str, text_col: str, first_digit: int = FIRST_DIGIT,
                 growth: int = GROWTH) -> DataFrame:
    """`doc` (the row itself), `keep_id`, `group_size` and `kept` for every document."""
    whole = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"))
    text, doc_id = F.col("doc")[text_col], F.col("doc")[id_col]

    def digit(start: int, width: int) -> Column:
        return folded(F.substring(text, start, width)).alias("digit")

    size = F.coalesce(F.length(text), F.lit(0))
    heads = whole.select("doc", F.concat(size, F.lit(" "), digit(1, first_digit)).alias("digit"))
    # Lists of digits grow with the corpus and are never broadcast, whatever their size: texts always
    # move to the part of their digit, so work and disk grow in proportion.
    shared = stored(heads.groupBy("digit").count().where("count > 1")
                    .select("digit", F.monotonically_increasing_id().alias("part")), "text-heads").hint("merge")
    done = [heads.join(shared, "digit", "left_anti").select(
        "doc", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]
    rest = stored(heads.join(shared, "digit").select(
        "doc", "part", F.monotonically_increasing_id().alias("row")), "texts-in-parts")
    start, width = first_digit + 1, first_digit * growth
    while True:
        cut = rest.select("doc", "part", "row", digit(start, width))
        # `top` is the row that stays if the texts of the part end here.
        parts = stored(cut.groupBy("part", "digit")
                       .agg(F.count(F.lit(1)).alias("group_size"),
                            F.max(F.struct(doc_id.alias("id"), F.col("row").alias("top_row"))).alias("top"))
                       .withColumn("next", F.monotonically_increasing_id()), "text-parts").hint("merge")
        settled = (F.col("group_size") == 1) | (F.length("digit") < width)
        done.append(cut.join(parts.where(settled), ["part", "digit"]).select(
            "doc", F.col("top.id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.top_row")).alias("kept")))
        still_open = parts.where(~settled).select("part", "digit", "next")
        if still_open.isEmpty():
            return reduce(DataFrame.unionAll, done)
        rest = stored(cut.join(still_open, ["part", "digit"]).select(
            "doc", F.col("next").alias("part"), "row"), "texts-in-parts")
        start, width = start + width, width * growth


def distinct_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents without exact copies, in their own columns."""
    return exact_copies(docs, id_col, text_col).where("kept").select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the copy that stays, the number of copies, and the digest of its folded text."""
    # The digest is taken where a text is read, so that texts without copies stay there.
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", F.sha2(folded(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    return exact_copies(docs, "doc_id", "text").select(
        "doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")
