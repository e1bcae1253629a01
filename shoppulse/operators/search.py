"""Full-text product and document search: tokens, BM25 ranking, pages and facets.

Scores follow BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75:
idf(t) = ln(1 + (N - n(t) + 0.5) / (n(t) + 0.5)) and a term weight of
tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)), summed over the distinct
query tokens present in a row. Corpus statistics (N, avgdl, n(t)) are one
aggregate over the scanned rows, attached as a scalar subquery, so each row is
scored with column arithmetic and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.numbers import percent_text
from shoppulse.functions.text import tokens
from shoppulse.operators.ranking import global_row_number
from shoppulse.session import pin

K1 = 1.2
B = 0.75


def query_tokens(spark, query: str) -> list[str]:
    """Distinct tokens of a query string, tokenized exactly like the rows."""
    row = spark.range(1).select(F.array_distinct(tokens(F.lit(query))).alias("t")).first()
    return list(row["t"]) if row and row["t"] else []


def _term_frequency(toks, term: str):
    return F.size(F.filter(toks, lambda x: x == F.lit(term)))


def score_rows(rows: DataFrame, text_col: str, query: str, k1: float = K1, b: float = B) -> DataFrame:
    """All scanned rows with ``score`` and ``is_hit`` (shares a token with the query)."""
    spark = rows.sparkSession
    qts = query_tokens(spark, query)
    # Statistics and scores both read the scanned rows; pin them so an expensive
    # input (such as the sale join) is computed once.
    scanned = pin(rows.withColumn("_tok", tokens(text_col)))
    tf = {t: _term_frequency(F.col("_tok"), t) for t in qts}
    stats_cols = [F.count(F.lit(1)).alias("N"), F.avg(F.size("_tok")).alias("avgdl")]
    stats_cols += [F.count_if(F.array_contains("_tok", t)).alias(f"n{i}") for i, t in enumerate(qts)]
    stats = scanned.select(F.struct(*stats_cols).alias("s")).scalar()
    dl = F.size("_tok")
    score = F.lit(0.0)
    hit = F.lit(False)
    for i, t in enumerate(qts):
        n = stats[f"n{i}"]
        idf = F.log(1 + (stats["N"] - n + 0.5) / (n + 0.5))
        norm = tf[t] + k1 * (1 - b + b * dl / stats["avgdl"])
        score = score + F.when(tf[t] > 0, idf * tf[t] * (k1 + 1) / norm).otherwise(0.0)
        hit = hit | (tf[t] > 0)
    return scanned.withColumn("score", score).withColumn("is_hit", hit).drop("_tok")


def search_hits(rows: DataFrame, text_col: str, query: str) -> DataFrame:
    """Scored rows that share at least one token with the query."""
    return score_rows(rows, text_col, query).where(F.col("is_hit")).drop("is_hit")


def page_of_hits(hits: DataFrame, id_col: str, page: int, size: int) -> DataFrame:
    """Hits ranked ``(page-1)*size + 1`` to ``page*size`` by score, then id.

    ``orderBy().offset().limit()`` plans as a top-k per task plus a final merge,
    so only ``page*size`` rows per task ever move.
    """
    start = (page - 1) * size
    top = hits.orderBy(F.desc("score"), F.asc(id_col)).offset(start).limit(size)
    w = Window.orderBy(F.desc("score"), F.asc(id_col))
    return top.withColumn("rank", (F.row_number().over(w) + start).cast("int"))


def global_rank(hits: DataFrame, order) -> DataFrame:
    """Rank every hit from 1 in ``order`` (distributed; see ``global_row_number``)."""
    return global_row_number(hits, order, "rank")


def terms_facet(hits: DataFrame, field: str, n: int, term_name: str = "term") -> DataFrame:
    """The ``n`` most frequent non-null values of ``field``; ties by value ascending."""
    counts = (hits.where(F.col(field).isNotNull()).groupBy(field)
              .agg(F.count(F.lit(1)).alias("doc_count")))
    top = counts.orderBy(F.desc("doc_count"), F.asc(field)).limit(n)
    w = Window.orderBy(F.desc("doc_count"), F.asc(field))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col(field).alias(term_name), "doc_count")


def search_summary(rows: DataFrame, text_col: str, query: str, facet_field: str, metric_field: str,
                   facet_size: int = 2) -> DataFrame:
    """Hit count, best score, terms buckets of ``facet_field`` and mean of ``metric_field``."""
    hits = search_hits(rows, text_col, query)
    buckets = (terms_facet(hits, facet_field, facet_size)
               .select(F.sort_array(F.collect_list(F.struct("rank", "term", "doc_count"))).alias("b"))
               .select(F.transform("b", lambda x: F.struct(x["term"].alias("term"),
                                                           x["doc_count"].alias("doc_count")))).scalar())
    return hits.agg(F.count(F.lit(1)).alias("total"), F.max("score").alias("max_score"),
                    F.avg(metric_field).alias("avg_" + metric_field)).withColumn(
        f"{facet_field}_buckets", F.coalesce(buckets, F.array().cast(
            "array<struct<term:string,doc_count:bigint>>")))


AGE_BANDS = (("age_20_29", (20, 29)), ("age_30_up", (30, None)), ("age_under_20", (None, 19)))


def sale_search_summary(hits: DataFrame, male_value: str = "M") -> DataFrame:
    """Hit count, gender shares among the two top gender values, and age band shares.

    Of the two most frequent gender values (ties by value), ``male_value`` counts
    as male and the other as female. Shares are percents of their group's total,
    null for none. One pass over the hits: counts per gender value (a handful of
    rows) are reduced to the single summary row.
    """
    age = F.col("user_age")
    band_counts = []
    for name, (lo, hi) in AGE_BANDS:
        cond = age.isNotNull()
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        band_counts.append(F.count_if(cond).alias(name))
    per_gender = hits.groupBy("user_gender").agg(F.count(F.lit(1)).alias("n"), *band_counts)
    ranked = F.sort_array(F.collect_list(F.when(
        F.col("user_gender").isNotNull(),
        F.struct((-F.col("n")).alias("neg"), F.col("user_gender").alias("g"), F.col("n").alias("n")))))
    summary = per_gender.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                             *[F.coalesce(F.sum(n), F.lit(0)).alias(f"{n}_count") for n, _ in AGE_BANDS],
                             F.slice(ranked, 1, 2).alias("top2"))
    male = F.aggregate("top2", F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.when(x["g"] == male_value, x["n"]).otherwise(0))
    female = F.aggregate("top2", F.lit(0).cast("bigint"),
                         lambda acc, x: acc + F.when(x["g"] != male_value, x["n"]).otherwise(0))
    out = summary.select(F.col("total").cast("bigint").alias("total"), male.alias("male_count"),
                         female.alias("female_count"),
                         *[F.col(f"{n}_count").cast("bigint").alias(f"{n}_count") for n, _ in AGE_BANDS])
    genders = F.col("male_count") + F.col("female_count")
    ages = sum((F.col(f"{n}_count") for n, _ in AGE_BANDS), F.lit(0))
    return out.select(
        "total", "male_count", "female_count",
        percent_text(F.col("male_count"), genders).alias("male_share"),
        percent_text(F.col("female_count"), genders).alias("female_share"),
        *[F.col(f"{n}_count") for n, _ in AGE_BANDS],
        *[percent_text(F.col(f"{n}_count"), ages).alias(f"{n}_share") for n, _ in AGE_BANDS])
