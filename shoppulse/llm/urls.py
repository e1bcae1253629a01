"""URL filters: pattern rules fetched by their rarest literal token.

Every rule names literal tokens (runs of letters and digits) that a matching URL
must contain. The rule is indexed under the one that is rarest among all URLs,
so a URL's own tokens fetch the few rules worth trying, and only those run their
regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import LOWER, UPPER, map_batches

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; the matching rule of the highest ``rank`` wins."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0
    site: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, written ``example.org/news/``."""
    host, slash, path = site.partition("/")
    tokens = _TOKEN.findall(site.lower())
    if site[-1].isalnum():  # the prefix may end inside a longer token
        tokens = tokens[:-1]
    return UrlRule(verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(tokens), len(site), site)


SITE_RULES = tuple(site_rule(*r) for r in (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")))

# Subjects and page kinds that hold no prose worth training on.
_BLOCKED = ("casino", "poker", "betting", "porn", "xxx", "escort", "viagra", "cialis", "torrent", "warez",
            "login", "signin", "signup", "checkout", "cart", "adserver", "doubleclick")
WORD_RULES = tuple(UrlRule("block", rf"(?i)(?<![a-z0-9]){w}(?![a-z0-9])", (w,)) for w in _BLOCKED)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(str.maketrans(UPPER, LOWER)), re.match(r"[^?#]*", rest[len(host):])[0]


def token_counts(pages: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """How many URLs hold each token that a rule names: as many rows as the rules have tokens."""
    named = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_intersect(F.split(F.lower("url"), "[^a-z0-9]+"), F.array(*map(F.lit, named)))
    return dict(pages.select(F.explode(tokens).alias("token")).groupBy("token").count().collect()) if named else {}


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + WORD_RULES) -> DataFrame:
    """Judge every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the pattern that decided.

    ``rule`` names the site rule that won, the longest one that fits; without one,
    word rules decide, and a URL that no rule matches is allowed. A null URL and one
    without ``://`` have an empty host and path, which nothing matches. Repeated
    rows are judged again; other columns are ignored.
    """
    counts = token_counts(pages.select("url"), rules)
    index: dict[str, list[int]] = defaultdict(list)
    for i, r in enumerate(rules):
        index[min(r.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(i)
    found = dict(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = [re.compile(r.pattern).search for r in rules]
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                place = host + path
                tried = {i for t in ("", *_TOKEN.findall(place.lower())) for i in found.get(t, ())}
                best = max((rules[i] for i in tried if tests[i](place)), key=lambda r: (r.rank, r.pattern), default=None)
                rows.append((host, path, best and best.site, best.verdict if best else "allow", best and best.pattern))
            columns = [pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["page_id", "host", "path", "rule", "verdict", "pattern"])

    return map_batches(pages.select(F.col("page_id").cast("long"), "url"), judge,
                       "page_id long, host string, path string, rule string, verdict string, pattern string")
