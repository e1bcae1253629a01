"""Toxicity: restore disguised words by a noisy-channel model, then score them.

Writers hide words behind digits and signs (``1d1ot``), separators (``i.d.i.o.t``)
and repetition (``idiooot``). A disguised word is a lattice of the characters it
may stand for; the Viterbi path under a character language model, counted over
all documents, restores it. The score of a text is the highest toxic share, among
labelled documents, of any restored word or word beginning it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import map_batches, staged
from shoppulse.llm.memo import Memo

# The classifier alone is fitted on a sample: at most this many labelled documents.
TRAIN_DOCS = 20_000
MIN_TOXIC_DOCS = 3

# The model's alphabet; all other characters share the code 0, a word border.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâäæçèéêëìíîïñòóôöœùúûüßåø"
_SIZE = len(LETTERS) + 1

# What a sign may stand for inside a word.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "ao", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SEPARATORS = ".-_*~ '"

_SIGNS = "".join(c for c in DISGUISES if not c.isdigit())
_EDGES = re.compile(r"^\W+|\W+$")
_PUNCTUATION = re.compile(rf"^[^\w{re.escape(_SIGNS)}]+|[^\w{re.escape(_SIGNS)}]+$")  # edges that stand for no letter
_SIGNED = re.compile(f"[{re.escape(_SIGNS)}]")
_DISGUISED = re.compile(rf"[{re.escape(''.join(DISGUISES) + SEPARATORS)}]|(\w)\1\1")
_NUMBER = re.compile(r"[(+~-]*[$€£]?\d+(?:[^\w@$€£!]+\d+)*[$€£+!]?")
_REPEATED = re.compile(r"(.)\1+")
_STRETCHED = re.compile(r"(.)\1{3,}")
_SPACED = re.compile(r"(?<!\w)[^\W_](?:[ .\-_*~][^\W_]){3,}(?!\w)")
_SPAN = 40  # letters looked at together from each start in such a run; longer words are known by their beginnings


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of character triples over all texts, as an array of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.zeros(1 << 16, np.int32)
        for i, letter in enumerate(LETTERS, 1):
            codes[ord(letter)] = codes[ord(letter.upper()[0])] = i
        codes[ord("S")] = LETTERS.index("s") + 1  # the capital of ß starts with it
        total = np.zeros(_SIZE ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                points = np.frombuffer(f"  {text.as_py()} ".encode("utf-16-le", "replace"), "<u2")
                c = codes[points]
                total += 0 if len(c) < 3 else np.bincount((c[:-2] * _SIZE + c[1:-1]) * _SIZE + c[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"triple": at.astype(np.int32), "n": total[at]})

    rows = (map_batches(docs.where("text IS NOT NULL").select("text"), count, "triple int, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(_SIZE ** 3, np.int64)
    counts[rows["triple"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts.reshape(_SIZE, _SIZE, _SIZE)


class Restorer:
    """Viterbi decoding of disguised words under the character model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 1.0
        back_off = pairs / pairs.sum(axis=1, keepdims=True)
        self._cost = -np.log((counts + 2 * back_off) / (counts.sum(axis=2, keepdims=True) + 2))
        self._code = {c: i for i, c in enumerate(LETTERS, 1)}

    def _readings(self, word: str, at: int) -> list[tuple[str, float]]:
        """What the character at a position may stand for, with the channel's cost."""
        char = word[at]
        if char in self._code:
            again = at and word[at - 1] == char
            return [(char, 1.0 if again and at > 1 and word[at - 2] == char else 0.0), *([("", 0.5)] if again else [])]
        if char in DISGUISES:
            return [(c, 0.5) for c in DISGUISES[char]] + [("", 12.0)]
        return [("", 0.2 if char in SEPARATORS else 4.0)]

    def restore(self, word: str) -> str:
        """The likeliest plain word; plain words and numbers come back as they are."""
        if not _DISGUISED.search(word) or _NUMBER.fullmatch(word):
            return word
        word = _STRETCHED.sub(r"\1\1\1", word)
        paths = {(0, 0): (0.0, None)}  # the last two letters: cost, and the letters so far as a chain from the last
        for at in range(len(word)):
            step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, chain) in paths.items():
                for char, weight in self._readings(word, at):
                    c = self._code.get(char, 0)
                    state, total = ((b, c), cost + weight + self._cost[a, b, c]) if char else ((a, b), cost + weight)
                    if total < step.get(state, (np.inf,))[0]:
                        step[state] = (total, (char, chain) if char else chain)
            paths = step
        last = min(paths, key=lambda state: paths[state][0] + self._cost[(*state, 0)])
        chain, letters = paths[last][1], []
        while chain:
            letters.append(chain[0])
            chain = chain[1]
        return "".join(reversed(letters))


def _words(text: str) -> list[str]:
    """Words of a text, and what may be words in letters written apart.

    Those show no word borders (``y o u i d i o t``), so a word may start at each letter.
    """
    text = text.lower()
    runs = [re.sub(r"[ .\-_*~]", "", m) for m in _SPACED.findall(text)]
    return text.split() + [run[i:i + _SPAN] for run in runs for i in range(len(run))]


def _forms(word: str) -> set[str]:
    """The word without the signs around it, and with those that may be letters (``a$$``, ``(lown``).

    A bracket before or an exclamation mark after such a word may be either.
    """
    forms = {_EDGES.sub("", word)}
    if _SIGNED.search(word):
        signed = _PUNCTUATION.sub("", word)
        forms |= {signed, signed.lstrip("(").rstrip("!")}
    return forms


def _features(word: str, restorer: Restorer, learning: bool = False) -> set[str]:
    """The restored word and its beginnings, and the same behind ``=`` with each repeated letter written once.

    Every word is learned in both forms, but only words that repeat a letter are looked
    up in the second: ``stuupid`` there meets ``stupid``, while ``as`` never meets ``ass``.
    """
    found = set()
    for plain in {restorer.restore(form) for form in _forms(word)} - {""}:
        once = _REPEATED.sub(r"\1", plain)
        found.update((f"{plain}$", *(plain[:n] for n in (4, 5, 6) if len(plain) >= n)))
        if learning or once != plain:
            found.update((f"={once}$", *(f"={once[:n]}" for n in (4, 5, 6) if len(once) >= n)))
    return found


def train(docs: DataFrame, labels: DataFrame, restorer: Restorer, limit: int = TRAIN_DOCS) -> dict[str, float]:
    """Toxic share of the labelled documents that hold a feature, drawn towards the overall share.

    ``labels`` has ``doc_id`` and ``toxic``; those of the lowest ``doc_id`` hashes are
    used, ``limit`` at most, and copies of a text count once. The pull towards the
    overall share is that of five documents and a fiftieth of the toxic ones, so a
    few odd words of one source don't mark a text.
    """
    picked = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(limit))
    sample = staged(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
                    .select("text", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["text"]), "labelled")

    def count(only: frozenset | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Memo(lambda w: _features(w, restorer, learning=True))
            found: Counter = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    held = {f for w in set(_words(text)) for f in known[w]}
                    found.update(held if only is None else held & only)
            yield pa.RecordBatch.from_pydict({"feature": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})
        return run

    def counted(toxic: int, only: frozenset | None = None) -> dict[str, int]:
        rows = map_batches(sample.where(F.col("toxic") == toxic).select("text"), count(only), "feature string, n long")
        return dict(rows.groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= (MIN_TOXIC_DOCS if toxic else 1)).collect())

    sizes = dict(sample.groupBy("toxic").count().collect())
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    weight = 5 + sizes.get(1, 0) / 50
    bad = counted(1)
    good = counted(0, frozenset(bad)) if bad else {}
    odds = {f: (n + weight * share) / (n + good.get(f, 0) + weight) for f, n in bad.items()}
    return {f: p for f, p in odds.items() if p > share} | {"": share / 2}


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) for every document.

    Only texts are scored; null and empty ones get the lowest score. Without labels
    every score is 0. Repeated rows are scored again, other columns ignored.
    """
    restorer = Restorer(letter_counts(docs))
    shares = train(docs, labels, restorer, limit)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = shares[""]
        known = Memo(lambda w: max((shares.get(f, lowest) for f in _features(w, restorer)), default=lowest))
        for batch in batches:
            scores = np.array([max(map(known.__getitem__, _words(t.as_py())), default=lowest) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), score,
                       "doc_id long, score double, predicted int")
