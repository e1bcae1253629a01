"""Line deduplication: drop lines that many documents share.

Lines are exploded as hashes of their normalised form, documents are counted per
hash, and lines over the threshold leave every document but the one with the
largest ``doc_id``. What stays is put together again in its old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import WHITE_SPACE, ascii_lower, sized, staged

MIN_CHARS = 20
MIN_DOCS = 3


def line_key(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """128-bit hash of the trimmed, lower-cased line; null for shorter lines."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    key = ascii_lower(bare)
    return F.when(F.length(bare) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per document that loses lines: ``doc_id`` and the keys it loses."""
    keys = F.array_distinct(F.array_compact(F.transform(_lines(F.col("text")), lambda x: line_key(x, min_chars))))
    held = staged(docs.select("doc_id", F.explode(keys).alias("key")), "line-keys")
    common = (held.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_docs).select("key", "keeper"))
    lost = held.join(sized(staged(common, "common-lines")), "key").where(F.col("doc_id") < F.col("keeper"))
    return lost.groupBy("doc_id").agg(F.collect_set("key").alias("_lost"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      counts: bool = True) -> DataFrame:
    """The documents without the lines they share, with ``n_lines`` and ``n_dropped`` added.

    A null text is one empty line and becomes an empty text. Short lines always
    stay, as does every line of a document that holds the largest id of its key.
    Rows are documents: each ``doc_id`` is expected once. Other columns pass through;
    those named like the two counts are replaced by them, or kept if ``counts`` is False.
    """
    lost = sized(staged(shared_lines(docs.select("doc_id", "text"), min_chars, min_docs), "lost-lines"), 200_000)
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    df = rows.join(lost, "doc_id", "left").withColumn("_lines", _lines(F.col("_row.text")))
    kept = F.when(F.col("_lost").isNull(), F.col("_lines")).otherwise(F.filter(
        "_lines", lambda x: ~F.coalesce(F.array_contains("_lost", line_key(x, min_chars)), F.lit(False))))
    df = df.withColumn("_kept", kept)
    added = {"n_lines": F.size("_lines").cast("long"),
             "n_dropped": (F.size("_lines") - F.size("_kept")).cast("long")} if counts else {}
    return df.select(
        *[F.col(f"_row.`{c}`") if c != "text" else F.array_join("_kept", "\n").alias("text") for c in docs.columns if c not in added],
        *[value.alias(name) for name, value in added.items()])
