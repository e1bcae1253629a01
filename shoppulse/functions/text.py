"""Text helpers: search tokens and single-space word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token per Han character, or per run of other letters and digits (any script).
TOKEN_PATTERN = r"[\p{IsHan}]|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Lower-cased search tokens of a text; an empty array for null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def space_words(text) -> Column:
    """Words of a text cut at every single space.

    Empty pieces at the end are dropped, leading and inner ones kept; a text of
    spaces only gives no word and an empty text gives one empty word. Other white
    space stays inside words.
    """
    text = _col(text)
    trimmed = F.regexp_replace(text, r" +\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when((trimmed == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
