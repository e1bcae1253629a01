"""Quality rules: a threshold table compiled into one Spark projection.

Every rule names a measure of the text, a lower bound and an upper bound. The
measures are built-in Spark expressions, so a document is judged where it is
read: no user function runs and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import WHITE_SPACE, white_words

SYMBOLS = "#*$%&|<>"

# The commonest function words of English, French, German and Spanish.
STOP_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = ("the of and to in that is was for it with as his on be at by had not are but from or have an they which "
              "you were her she there would their we him been has when who will no more if out so this "
              "de la le les des du et en un une que qui dans pour pas sur est au par avec il ce se son sont ne plus ou "
              "der die das und den von zu ist mit sich des auf für nicht ein eine als auch es an werden aus er hat dass sie "
              "el los las y del por con una su para al lo como más pero sus o fue").split()
STOP_FORMS = sorted({form for w in STOP_WORDS for form in (w, w.capitalize())})


@dataclass(frozen=True)
class Rule:
    """Keep a document only if ``low <= measure <= high`` (a missing bound is open)."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Hard limits: length, and words inside three-word runs that repeat within the text.
BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repetitive", "repeat_ratio", high=0.5),
)

QUALITY_RULES = (
    Rule("word_length", "mean_word_length", low=2, high=12),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("stop_words", "stop_ratio", low=0.02),
    Rule("shouting", "upper_ratio", high=0.3),
    Rule("repeated_lines", "dup_line_ratio", high=0.3),
)


def _window_hashes(words: Column) -> Column:
    """Hash of each window of three words, by position."""
    return F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                   1, F.greatest(F.size(words) - 2, F.lit(0)))


def _alike(values: Column, same) -> Column:
    """Elements of a sorted array that equal a neighbour under ``same``."""
    return F.filter(values, lambda x, i: F.coalesce(same(x, F.get(values, i - 1)), F.lit(False))
                    | F.coalesce(same(x, F.get(values, i + 1)), F.lit(False)))


def _has_stop_list(lang: Column, text: Column, word_chars: Column) -> Column:
    """Whether the stop words can tell anything about a text; without a language, Latin letters decide."""
    latin = F.length(F.regexp_replace(text, "[^A-Za-z]+", ""))
    return F.when(lang.isNotNull(), F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0)).isin(*STOP_LANGUAGES)).otherwise(
        2 * latin >= word_chars)


def measured(docs: DataFrame, text: str = "text", lang: Column | None = None) -> DataFrame:
    """Add a column for each measure that rules can name.

    ``docs`` holds the text and columns of other names only.

    A null or empty text has no words; its ratios are 0. A ratio of stop words that is low
    because there is no list for the text's language is null, which breaks no rule.

    Repeated three-word windows are found by sorting: 34 bits of each window's
    hash and its position share one long, equal neighbours are candidates, and
    the full hashes of those few decide. Each repeated window then covers the
    words up to the next one, three at most.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = reduce(lambda s, c: F.replace(s, F.lit(c)), SYMBOLS, body)
    # Each step is used more than once by the next, so Spark evaluates it once per row.
    df = docs.withColumn("_words", white_words(body))
    df = df.withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
    long = lambda c: c.cast("long")
    df = df.select(
        *docs.columns, "_words",
        long(F.size("_words")).alias("n_words"),
        long(F.length(F.array_join("_words", ""))).alias("word_chars"),
        long(F.length(body) - F.length(bare)).alias("n_symbols"),
        long(F.length(F.regexp_replace(body, r"[^\p{Lu}]+", ""))).alias("n_upper"),
        long(F.size(F.filter("_words", lambda w: w.isin(STOP_FORMS)))).alias("n_stop"),
        long(F.size("_lines")).alias("n_lines"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"))
    df = df.withColumn("_hash", _window_hashes(F.col("_words"))).drop("_words")
    position = F.lit((1 << 30) - 1)
    df = df.withColumn("_sorted", F.sort_array(F.transform(
        "_hash", lambda h, i: F.shiftleft(h, 30).bitwiseOR(i.cast("long")))))
    near = _alike(F.col("_sorted"), lambda x, y: F.shiftright(x, 30) == F.shiftright(y, 30))
    exact = F.transform(near, lambda x: F.struct(
        F.get("_hash", x.bitwiseAND(position).cast("int")).alias("h"), x.bitwiseAND(position).alias("i")))
    df = df.withColumn("_sorted", F.sort_array(exact)).drop("_hash")
    df = df.withColumn("_sorted", F.sort_array(F.transform(
        _alike(F.col("_sorted"), lambda x, y: x["h"] == y["h"]), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_sorted", lambda x, i: F.coalesce(F.least(F.get("_sorted", i + 1) - x, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    df = df.withColumn("n_repeat_words", covered).drop("_sorted")
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    lang = F.lit(None).cast("string") if lang is None else lang
    # Few texts have a low ratio, so few need a look at their letters.
    told = (F.col("n_stop") * 20 > F.col("n_words")) | _has_stop_list(lang, body, F.col("word_chars"))
    return df.withColumns({
        "repeat_ratio": ratio("n_repeat_words", "n_words"), "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"), "stop_ratio": F.when(told, ratio("n_stop", "n_words")),
        "upper_ratio": ratio("n_upper", "word_chars"), "dup_line_ratio": ratio("n_dup_lines", "n_lines")})


def broken(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured row breaks, in table order."""
    checks = []
    for r in rules:
        value = F.col(r.measure)
        ok = F.lit(True)
        if r.low is not None:
            ok = ok & (value >= r.low)
        if r.high is not None:
            ok = ok & (value <= r.high)
        checks.append(F.when(~ok, F.lit(r.name)))
    return F.array_compact(F.array(*checks))


def _language(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = QUALITY_RULES) -> DataFrame:
    """One row per document: its measures, the rules it breaks and the verdict.

    Null and empty texts have no words and fail the length rule. Repeated rows are
    judged one by one. A ``lang`` column is used if there is one; others are ignored.
    """
    df = measured(docs.select("doc_id", "text", _language(docs).alias("_lang")), lang=F.col("_lang"))
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size(broken(BASE_RULES)) > 0).alias("base_failed"),
        (F.size(broken(BASE_RULES + rules)) == 0).alias("kept"),
        broken(BASE_RULES + rules).alias("broken_rules"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = QUALITY_RULES) -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("text").alias("_text"),
                      _language(docs).alias("_lang"))
    # A filter can't pass the generator, so the measures are not worked out again inside it.
    verdict = F.explode(F.array(F.size(broken(BASE_RULES + rules)) == 0)).alias("_kept")
    return measured(row, "_text", F.col("_lang")).select("_row", verdict).where("_kept").select("_row.*")
