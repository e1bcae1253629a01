"""Benchmark decontamination by winnowing.

Texts are read as lower-cased words. Of every run of ``window`` words only the
smallest hash of its ``gram``-word grams is kept, on both sides alike, so any
shared run of ``window`` words leaves at least one common fingerprint. Documents
that share one are candidates; there each hit is extended to whole windows,
which decide. Only built-in expressions run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import ascii_lower, sized, staged

WINDOW = 10
GRAM = 5

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _NOT_WORD), "")


def _grams(words: Column, n: int) -> Column:
    """128-bit hashes of all runs of ``n`` words, by position."""
    def hashed(w: Column, i: Column) -> Column:
        run = [w, *(F.get(words, i + k) for k in range(1, n))]
        return F.struct(F.xxhash64(*run).alias("a"), F.xxhash64(F.lit(n), *run).alias("b"))
    return F.slice(F.transform(words, hashed), 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))


def _with_fingerprints(words: DataFrame, window: int, gram: int) -> DataFrame:
    """Replace ``_words`` by ``_prints``: the minimum gram hash of every run of ``window`` words."""
    grams = F.transform("_words", lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, gram))))
    df = words.withColumn("_grams", F.slice(grams, 1, F.greatest(F.size("_words") - (gram - 1), F.lit(0)))).drop("_words")
    low = F.transform("_grams", lambda x, i: F.least(x, *(F.get("_grams", i + k) for k in range(1, window - gram + 1))))
    return df.withColumn("_prints", F.array_distinct(
        F.slice(low, 1, F.greatest(F.size("_grams") - (window - gram), F.lit(0))))).drop("_grams")


def _worded(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key), _words(ascii_lower(F.col("text"))).alias("_words"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items they come from.

    A window is ``window`` consecutive words of an item, or a whole shorter item
    that has a word. ``n_hit`` counts the document's words inside any occurrence
    of a window; ``items`` lists the items concerned, sorted as text. Null and
    empty texts have no words and no windows. Repeated items count once per
    ``item_id``; rows of ``docs`` are told apart by ``doc_id``.
    """
    items = staged(_worded(benchmark, "item_id").where(F.size("_words") > 0), "benchmark-words")
    span = F.least(F.size("_words"), F.lit(window))
    lengths = sorted(r[0] for r in items.select(span).distinct().collect())  # at most ``window`` values
    windows = reduce(DataFrame.unionByName, [
        items.where(span == n).select("item_id", F.lit(n).alias("span"), F.explode(_grams(F.col("_words"), n)).alias("run"))
        for n in lengths or [window]]).distinct()
    windows = sized(staged(windows, "benchmark-windows"))

    # Every document keeps one row without a fingerprint, which carries its length on.
    prints = sized(staged(_with_fingerprints(items, window, gram).select(
        F.explode("_prints").alias("_print")).distinct().withColumn("_known", F.lit(True)), "benchmark-prints"))
    found = (_with_fingerprints(_worded(docs, "doc_id").withColumn("n_words", F.size("_words").cast("long")), window, gram)
             .select("doc_id", "n_words", F.explode(F.concat(F.array(F.lit(None).cast("long")), "_prints")).alias("_print"))
             .join(prints, "_print", "left").where(F.col("_print").isNull() | F.col("_known")))
    found = staged(found.select("doc_id", "n_words", "_known"), "document-prints")

    candidates = staged(found.where("_known").select("doc_id").distinct(), "candidates")
    near = docs.select("doc_id", "text").join(sized(candidates), "doc_id", "left_semi")
    runs = []
    for n in lengths:  # an item shorter than a window has no fingerprint; all documents are read for it
        words = _worded(near if n == window else docs, "doc_id")
        runs.append(words.select("doc_id", F.posexplode(_grams(F.col("_words"), n)).alias("pos", "run"))
                    .join(windows.where(F.col("span") == n), "run"))
    sizes = found.where(F.col("_known").isNull()).select("doc_id", "n_words")
    if not runs:
        return sizes.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("items"))
    hits = staged(reduce(DataFrame.unionByName, [r.select("doc_id", "pos", "span", "item_id") for r in runs]), "hits")
    covered = (hits.select("doc_id", "pos", "span").distinct()
               .select("doc_id", F.explode(F.sequence("pos", F.col("pos") + F.col("span") - 1)).alias("at")).distinct()
               .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    named = (hits.select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (sizes.join(covered.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    hit = staged(benchmark_hits(docs, benchmark, window, gram).where("n_hit > 0").select("doc_id"), "contaminated")
    return docs.join(sized(hit), "doc_id", "left_anti").select(docs.columns)
