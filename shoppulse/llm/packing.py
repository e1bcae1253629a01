"""Pack tokenized documents into as few training sequences of a fixed length as possible.

How many pieces there are of each length is all that the packing depends on, so the
problem is solved on that histogram, whose size the sequence length bounds:

1. A configuration is a choice of lengths that fit into one sequence. The linear program
   asks for the fewest configurations that use up the histogram. It is solved by
   multiplicative weights: lengths that are behind weigh more, a knapsack over the weighted
   lengths names the best configurations, and these are added.
2. Rounding takes whole sequences while pieces last; best fit packs the few that remain.

Each piece then finds its place from its length and its number among the pieces of that
length, which tasks count on their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import importable, map_batches, sized, staged
from shoppulse.llm.encoders import text_encoder

CAPACITY, END_ID = 2048, 0
# The linear program: rounds, steps of each, how strongly lengths that are behind are preferred, and long ones.
ROUNDS, STEPS, EAGERNESS, LONG_FIRST = 3, 60, 3.0, 0.02

Configuration = tuple[tuple[int, int], ...]  # (length, copies), longest first


def _knapsack(values: np.ndarray) -> np.ndarray:
    """For every room up to the capacity, the length to take next in a filling of greatest value (0: none)."""
    capacity = len(values) - 1
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = values[1:room + 1] + best[room - 1::-1]
        k = int(np.argmax(totals))
        if totals[k] > 0:
            best[room], take[room] = totals[k], k + 1
    return take


def _fillings(take: np.ndarray, first: np.ndarray) -> list[Configuration]:
    """The best configuration that holds each length of ``first``."""
    rooms, found = len(take) - 1 - first, [first]
    while True:
        more = take[rooms]
        if not more.any():
            break
        found.append(more)
        rooms = rooms - more
    return [tuple(sorted(Counter(c[c > 0].tolist()).items(), reverse=True)) for c in np.stack(found, axis=1)]


def fractional_packing(counts: np.ndarray, steps: int = STEPS) -> dict[Configuration, float]:
    """Solve the configuration linear program: how many sequences of each configuration to use.

    ``counts[l]`` pieces have the length l; the sequence length is the greatest l. After each
    of the steps, an equal part more of every length is due; a length weighs exponentially
    less the further it is ahead of that.
    """
    lengths, size = np.flatnonzero(counts), np.arange(len(counts))
    covered, amounts = np.zeros(len(counts)), defaultdict(float)
    for step in range(1, steps + 1):
        ahead = covered / np.maximum(counts, 1) - step / steps
        # Of equally full sequences, those of long pieces come first: short ones fill gaps later.
        values = np.where(counts > 0, size * (1 + LONG_FIRST * size / len(counts)) * np.exp(-EAGERNESS * ahead), 0.0)
        behind = lengths[ahead[lengths] < 0]
        if not len(behind):
            continue
        for configuration in sorted(set(_fillings(_knapsack(values), behind)), reverse=True):
            amount = max((counts[length] * step / steps - covered[length]) / copies for length, copies in configuration)
            if amount > 0:
                amounts[configuration] += amount
                for length, copies in configuration:
                    covered[length] += amount * copies
    return amounts


def whole_packing(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[Configuration, int]]:
    """Configurations and how often each is used, so that every piece is packed exactly once.

    The most used configurations are rounded up first, each as far as its pieces last. What
    is left is solved again, and at last packed by best fit.
    """
    left, packed = counts.copy(), []
    for _ in range(rounds):
        for configuration, amount in sorted(fractional_packing(left).items(), key=lambda x: (-x[1], x[0])):
            times = min(int(np.ceil(amount)), *(int(left[length]) // copies for length, copies in configuration))
            if times:
                packed.append((configuration, times))
                for length, copies in configuration:
                    left[length] -= times * copies
    return packed + _best_fit(left)


def _best_fit(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """Best fit, longest pieces first, over groups of sequences that hold the same lengths."""
    capacity = len(counts) - 1
    groups: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)  # by room left
    room_left = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            fits = np.flatnonzero(room_left[length:])
            room = length + int(fits[0]) if len(fits) else capacity
            configuration, times = groups[room].pop() if len(fits) else ((), n)
            copies = min(room // length, n)
            used = min(times, n // copies)
            if len(fits) and used < times:
                groups[room].append((configuration, times - used))
            room_left[room] = bool(groups[room])
            rest = room - copies * length
            groups[rest].append(((*configuration, (length, copies)), used))
            room_left[rest] = True
            n -= used * copies
    return [group for held in groups.values() for group in held]


class Places:
    """Where the n-th piece of a length goes."""

    def __init__(self, packed: list[tuple[Configuration, int]]):
        runs, sequence, seen = [], 0, Counter()
        for configuration, times in packed:
            offset = 0
            for length, copies in configuration:
                runs.append((length, seen[length], sequence, copies, offset))
                seen[length] += times * copies
                offset += length * copies
            sequence += times
        self.sequences = sequence
        runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self.keys, self.runs = self._key(runs[:, 0], runs[:, 1]), runs[:, 1:]

    @staticmethod
    def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (length << 44) + number

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers (from 0 for each length)."""
        start, sequence, copies, offset = self.runs[np.searchsorted(self.keys, self._key(length, number), "right") - 1].T
        place = number - start
        return sequence + place // copies, offset + place % copies * length


def encode_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first piece may be shorter than the
    capacity. ``part`` and ``nth`` number the pieces of one length. Null texts count as empty;
    repeated rows and null ids are packed like others; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, seen = text_encoder(model), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode_text(text.as_py() or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, total, capacity)]):
                    until = start + capacity if piece else first
                    rows.append((doc_id, piece, start, until - start, ids[4 * start:4 * until], part, seen[until - start]))
                    seen[until - start] += 1
                if len(rows) >= 1024:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    return staged(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode,
                              "doc_id long, piece int, start long, length long, ids binary, part int, nth long"), "pieces")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
    names = ("doc_id", "piece", "start", "length", "ids", "part", "nth")
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(names))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces, in as few sequences as can be found."""
    importable(pieces.sparkSession)
    counts = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length at most
        histogram[row["length"]] = row["n"]
    places = Places(whole_packing(histogram))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first")), "piece-starts")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(sized(starts), ["length", "part"])
            .withColumn("_place", place("length", F.col("_first") + F.col("nth")))
            .select(*[c for c in pieces.columns if c not in ("part", "nth")], "_place.*"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and the ``ids`` of its pieces one after the other."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces, F.lit(b"").cast("binary"), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
