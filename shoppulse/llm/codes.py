"""Compress vectors to short codes: each of a few equal parts becomes the number of its nearest codebook entry.

Nearest entries are found by slicing and intersecting. For each coordinate, the
entries are sorted, and a bit mask tells which of them lie in each prefix of that
order. The entries within a radius of a value are then the difference of two prefix
masks, and those within the radius in every coordinate are the AND of these slices.
No entry outside it can be nearer than the radius. Only the entries that are left
get their distance computed, so assignments are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import map_batches, sized, staged
from shoppulse.llm.vectors import longest, matrix, whole_vectors

# Rows whose candidates are joined, so that their distances take one multiplication.
_TILE = 128


class Codebook:
    """Entries of one part, with their sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.int64)
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, order, axis=0)
        words = -(-len(entries) // 64)
        bits = np.zeros((len(entries), words), np.uint64)
        numbers = np.arange(len(entries))
        bits[numbers, numbers // 64] = np.uint64(1) << (numbers % 64).astype(np.uint64)
        self.prefixes = [np.concatenate([np.zeros((1, words), np.uint64), np.bitwise_or.accumulate(bits[order[:, k]])])
                         for k in range(entries.shape[1])]

    def within(self, values: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per row, the mask of the entries within its radius in every coordinate."""
        slices = []
        for k, prefix in enumerate(self.prefixes):
            low = np.searchsorted(self.sorted[:, k], values[:, k] - radius)
            high = np.searchsorted(self.sorted[:, k], values[:, k] + radius, "right")
            slices.append(prefix[high] ^ prefix[low])
        return reduce(np.bitwise_and, slices)

    def nearest(self, values: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry (the first of equally near ones) and its squared distance.

        The distance to ``guess``, an entry for each row, is the initial radius.
        """
        number, error = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
        if not values.shape[1]:
            return number, error
        # Rows with like guesses have like candidates.
        order = np.argsort(guess, kind="stable")
        values, guess = values[order], guess[order]
        squares = ((values - self.entries[guess]).astype(np.int64) ** 2).sum(axis=1)
        # A double's root can be a little low; one more keeps every entry that is as near.
        masks = self.within(values, np.sqrt(squares).astype(np.int64) + 1)
        for at in range(0, len(values), _TILE):
            rows, mask = values[at:at + _TILE], masks[at:at + _TILE]
            union = np.bitwise_or.reduce(mask, axis=0)
            left = np.flatnonzero(np.unpackbits(union.astype("<u8").view(np.uint8), bitorder="little"))
            entries = self.entries[left].astype(rows.dtype)
            distances = (rows * rows).sum(axis=1)[:, None] - 2 * (rows @ entries.T) + (entries * entries).sum(axis=1)
            best = np.argmin(distances, axis=1)
            number[order[at:at + _TILE]] = left[best]
            error[order[at:at + _TILE]] = distances[np.arange(len(rows)), best]
        return number, error


def _assign(rows: DataFrame, books: list[np.ndarray], width: int, func, schema: str) -> DataFrame:
    """Apply ``func(batch, parts, numbers, errors)`` to each batch, with its vectors cut and their parts assigned."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [Codebook(b) for b in books]
        guesses = [_guess(b) for b in books]
        for batch in batches:
            if len(batch):
                parts = np.split(matrix(batch.column("vector"), width), len(books), axis=1)
                found = [t.nearest(p, g(p)) for t, p, g in zip(tables, parts, guesses)]
                yield from func(batch, parts, *zip(*found))

    return map_batches(rows, assigned, schema)


def _guess(entries: np.ndarray):
    """A function that names a near entry for each row: the best of every sixteenth one."""
    few = np.arange(0, len(entries), 16)
    chosen = entries[few].astype(float)
    squares = (chosen * chosen).sum(axis=1)
    return lambda part: few[np.argmin(squares - 2 * (part.astype(float) @ chosen.T), axis=1)]


def _refined(rows: DataFrame, books: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Replace every entry by the mean of the parts assigned to it, rounded down; unused entries stay."""
    size = books[0].shape[1]

    def sums(batch, parts, numbers, errors):
        for k, (part, number) in enumerate(zip(parts, numbers)):
            used, place, count = np.unique(number, return_inverse=True, return_counts=True)
            total = np.zeros((len(used), size), np.int64)
            np.add.at(total, place, part.astype(np.int64))
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(used), k), "entry": used, "n": count, "total": pa.array(list(total), pa.list_(pa.int64()))})

    found = _assign(rows, books, width, sums, "part long, entry long, n long, total array<long>")
    columns = [F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(size)]
    # One row per codebook entry comes back.
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *columns).collect():
        books[row["part"]][row["entry"]] = [row[f"c{i}"] // row["n"] for i in range(size)]
    return books


def vector_codes(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                 vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors and the codebooks, one per part, that they refer to.

    Components x become ``floor(scale * x)``. Codebooks start as the parts of the vectors with
    the smallest ids and are refined in ``rounds`` passes over all rows. The result has ``vec_id``,
    ``label``, ``numbers`` (the entry for each part) and ``error`` (squared distance to them).

    Rows without an id or a finite vector are left out. Vectors shorter than the longest, or than
    a multiple of ``parts``, count as filled up with zeros. Repeated rows are coded one by one; at the start,
    equal ids go by vector. An empty table gives no rows and empty codebooks.
    """
    rows = staged(whole_vectors(rows.select(F.col("vec_id").cast("long"), F.col("label"), F.col(vector).alias("vector"))
                                .where("vec_id IS NOT NULL"), "vector", scale), "vectors")
    width = -(-longest(rows, "vector") // parts) * parts
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).toArrow().column("vector")
    start = matrix(first.combine_chunks(), width).astype(np.int64)
    books = [b.copy() for b in np.split(start, parts, axis=1)]
    for _ in range(rounds if len(start) else 0):
        books = _refined(rows, books, width)

    def codes(batch, _, numbers, errors):
        yield pa.RecordBatch.from_pydict({
            "vec_id": batch.column("vec_id"), "label": batch.column("label"),
            "numbers": pa.array(list(np.stack(numbers, axis=1)), pa.list_(pa.int64())), "error": sum(errors)})

    label = dict(rows.dtypes)["label"]
    return _assign(rows, books, width, codes, f"vec_id long, label {label}, numbers array<long>, error long"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the same label, null labels together."""
    codes = staged(codes, "codes")
    totals = staged(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sized(totals), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
