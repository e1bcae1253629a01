"""Prepare a corpus for language-model training, from raw documents to piece ids.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of tables) and
returns the documents it keeps, with their columns; the last returns ids. ``run``
applies all of them, with each result written to the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoppulse.llm import decontaminate, jaccard, lines, pieces, quality
from shoppulse.llm.common import staged
from shoppulse.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that break a quality rule; null and empty texts break the length rule."""
    return quality.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them."""
    return lines.drop_shared_lines(docs, counts=False)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return jaccard.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode every text with the SentencePiece model in ``TOKENIZER_DIR``."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
