"""Prepares a text corpus for training: five stages, each over all that the last one kept.

Toxic documents go, then line runs that repeat earlier text, near-copies of a document, and
documents with benchmark passages; what is left is encoded. Each stage takes (spark, docs, data
folder) and returns a DataFrame; its result is written to the shared work folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import bpe, decontamination, line_dedup, simhash, toxicity
from ledgerline.llm.storage import read, stored

STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("line dedup", line_dedup.first_occurrences),
    ("simhash near-dedup", simhash.one_per_group),
    ("benchmark decontamination", decontamination.without_passages),
    ("bpe encoding", bpe.encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
