"""JSON helpers: object detection, key presence and lenient integer leaves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^-?[0-9]+\z"


def object_keys(body: Column | str) -> Column:
    """Top-level keys of a JSON object, or null when the text is not one object.

    Broken or truncated JSON, arrays, bare values and empty text give null; a key
    whose value is null is still listed. Text after the closing brace is refused.
    """
    body = F.col(body) if isinstance(body, str) else body
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(body.rlike(r"\}\s*\z") & single, F.json_object_keys(body))


def decoded(text: Column | str, schema) -> Column:
    """Fields of a JSON text, read as leniently as :func:`object_keys` reads its keys."""
    return F.from_json(text, schema, {"allowUnquotedControlChars": "true"})


def is_object(body: Column | str) -> Column:
    return object_keys(body).isNotNull()


def may_contain(body: Column | str, *texts: str) -> Column:
    """Cheap pre-check before a JSON parse: the body could hold all of ``texts``.

    A key or string named in the JSON text appears verbatim unless it is written
    with ``\\u`` escapes, so bodies with an escape always pass. Substring tests
    cost far less than parsing a multi-kilobyte body.
    """
    body = F.col(body) if isinstance(body, str) else body
    cond = F.lit(True)
    for text in texts:
        cond = cond & body.contains(text)
    return body.contains("\\u") | cond


def has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def json_int(text: Column | str, dtype: str = "bigint") -> Column:
    """An integer leaf: a JSON whole number or a quoted string of decimal digits.

    Leaves are parsed as text, so ``561`` and ``"561"`` both arrive as ``561``;
    anything else (``1.5``, ``"abc"``, ``true``, out of range) becomes null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(INT_TEXT), text.try_cast(dtype))


def object_from_pairs(pairs: Column) -> Column:
    """JSON object text from an array of (name, value) structs.

    Values become JSON strings or null; when a name repeats, the last one wins.
    """
    kept = F.filter(
        pairs,
        lambda x, i: x["name"].isNotNull() & ~F.exists(
            F.slice(pairs, i + 2, F.size(pairs) - i - 1), lambda y: y["name"].eqNullSafe(x["name"])),
    )
    return F.to_json(F.map_from_entries(F.transform(kept, lambda x: F.struct(x["name"], x["value"]))))


def parsed_once(df):
    """Stop later filters from being pushed below an expensive parse.

    Catalyst inlines projected expressions into pushed-down predicates, which
    would run ``from_json`` again for every condition on a parsed field. Rows are
    re-emitted through a one-element ``inline`` generator; predicates on generated
    columns stay above it, so each body is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
