"""Number helpers: decimal text parsing and percentage formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text) -> Column:
    return F.coalesce(_col(text).rlike(DECIMAL_TEXT), F.lit(False))


def cents(text, precision: int = 16) -> Column:
    """Decimal text rounded half up to cents; null when it is not a number."""
    text = _col(text)
    # The third decimal alone decides; any more would be rounded themselves.
    exact = F.when(is_decimal_text(text), F.regexp_extract(text, r"^[^.]*(\.[0-9]{0,3})?", 0).try_cast("decimal(38,3)"))
    return F.round(exact, 2).try_cast(f"decimal({precision},2)")


def amount_or_zero(text, precision: int = 16) -> Column:
    """Order amount: null, absent or empty is 0.00; other non-numbers are null."""
    text = _col(text)
    return F.when(text.isNull() | (text == ""), F.lit(0).cast(f"decimal({precision},2)")).otherwise(
        cents(text, precision))


def number(text) -> Column:
    """A decimal number as double, null for null, empty or non-numeric text."""
    text = _col(text)
    return F.when(is_decimal_text(text), text.try_cast("double"))


def percent_text(part: Column, total: Column) -> Column:
    """``part / total`` as a percent with at most two decimals, half-even.

    Trailing zeros are dropped (``50%``, ``33.33%``, ``3.12%``); null when the
    total is 0 or null.
    """
    ratio = F.bround(part.cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 2)
    text = F.regexp_replace(F.regexp_replace(ratio.cast("decimal(22,2)").cast("string"), r"0+$", ""), r"\.$", "")
    return F.when(F.coalesce(total, F.lit(0)) != 0, F.concat(text, F.lit("%")))
