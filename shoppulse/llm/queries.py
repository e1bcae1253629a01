"""The text operators applied to a folder of tables.

Each function takes (spark, folder) and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import codes, decontaminate, jaccard, lines, packing, pieces, quality, repeats, shards, tokens, toxicity, urls
from shoppulse.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    hits = decontaminate.benchmark_hits(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of what stays."""
    kept = lines.drop_shared_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shard_layout(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies after all were shuffled into 24 shards of equal row counts."""
    written = shards.write_shards(read_table(spark, base, "documents"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.quality_report(read_table(spark, base, "documents"))


def _model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as compressed token files and read them back, with a checksum of each one's ids."""
    return tokens.token_digests(tokens.write_tokens(read_table(spark, base, "documents"), _model("word_bpe_49k.json")))


def piece_encoding(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to."""
    return pieces.encode_documents(read_table(spark, base, "documents"), _model("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return urls.filter_urls(read_table(spark, base, "pages"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training, to measure accuracy on."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.score_toxicity(docs, read_table(spark, base, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document inside passages of 50 words or more that an earlier one holds, and a digest of the rest."""
    kept = repeats.drop_repeats(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose five-word shingles agree to three quarters or more."""
    return jaccard.similar_documents(read_table(spark, base, "documents"))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding as a code of four bytes, with its error and a digest of the codebooks."""
    coded, books = codes.vector_codes(read_table(spark, base, "embeddings"))
    numbers = ",".join(str(x) for book in books for x in book.ravel())
    byte = lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))
    return codes.with_label_error(coded).select(
        "vec_id", F.array_join(F.transform("numbers", byte), "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 2048 tokens."""
    pieces_ = packing.encode_pieces(read_table(spark, base, "documents"), _model("byte_bpe_50k.json"))
    return packing.pack(pieces_.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
