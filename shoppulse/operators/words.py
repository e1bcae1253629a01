"""Word counts with exact single-space splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.text import space_words


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of every word; words are compared exactly.

    Counting is partially aggregated per task, so frequent words (including the
    empty word) never concentrate their raw occurrences in one reducer.
    """
    return (texts.where(F.col(column).isNotNull())
            .select(F.explode(space_words(column)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
