"""Substring deduplication: remove passages that an earlier document already holds.

Two texts share a passage of ``min_words`` words exactly if two of their suffixes meet in a
node of that depth in the suffix tree of all texts. The tree is built in parts that fit in memory:

1. Suffixes are dealt out by prefixes. Of the prefixes inside its first ``min_words`` words,
   a suffix goes by the one with the smallest hash. Neighbouring suffixes mostly share it, so
   they travel together as one stretch of words.
2. Prefixes have eight words at first. One that only a single document has leads to no repeat,
   and its suffixes are dropped. Stretches under a prefix that is too common for one task
   are dealt out again by prefixes of twice the length.
3. A task builds the subtree of each prefix. The nodes at ``min_words`` words are the repeats,
   and the smallest ``doc_id`` below a node is the document that keeps the passage.

Texts and stretches that are equal as a whole are represented by the first of them, so
thousands of copies of a passage make one row of its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import BROADCAST_ROWS, copies, map_batches, sized, staged
from shoppulse.llm.hashing import lowest, run_hashes, word_hashes

MIN_WORDS = 50
PREFIX = 8
# Stretches that a subtree takes; prefixes with more of them are made longer.
TREE_ROWS = 5_000

# A stretch: its first suffix, how many there are, their prefix, hashes of the first and the last one, all words.
_STRETCHES = "doc_id long, text_key long, at int, n int, prefix long, head long, tail long, words array<long>"
_RUNS = "doc_id long, text_key long, first int, last int"


def _stretches(words: np.ndarray, bounds: np.ndarray, min_words: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Per stretch: its text, its first suffix there, the number of suffixes, their prefix and its place among all words."""
    runs = np.maximum(np.diff(bounds) - min_words + 1, 0)
    row = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
    place, inside = bounds[row] + at, min_words - prefix + 1
    low = lowest(run_hashes(words, prefix), inside)[place] if len(row) else np.zeros(0, np.uint64)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (low[1:] != low[:-1])
    # A text that repeats itself can keep a prefix for long; no stretch is longer than its first and last suffix together.
    number = np.arange(len(row))
    first = np.flatnonzero((number - np.maximum.accumulate(np.where(new, number, 0))) % inside == 0)
    return row[first], at[first], np.diff(np.append(first, len(row))), low[first].view(np.int64), place[first]


def _stretch_rows(owners: pa.RecordBatch, words: np.ndarray, bounds: np.ndarray, min_words: int, prefix: int,
                  known: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of the stretches of some texts, or of those with one of the ``known`` prefixes of their text."""
    row, at, n, low, place = _stretches(words, bounds, min_words, prefix)
    if known is not None:
        edges, keep = np.searchsorted(row, np.arange(len(known) + 1)), np.zeros(len(row), bool)
        for i in range(len(known)):
            keep[edges[i]:edges[i + 1]] = np.isin(low[edges[i]:edges[i + 1]], known[i].values.to_numpy())
        row, at, n, low, place = (x[keep] for x in (row, at, n, low, place))
    if not len(row):
        return
    head, tail = (run_hashes(words, min_words, seed)[p].view(np.int64) for seed, p in ((1, place), (2, place + n - 1)))
    at = at + (owners.column("at").to_numpy()[row] if "at" in owners.schema.names else 0)
    for start in range(0, len(row), 8192):
        part = slice(start, start + 8192)
        ends = np.append(0, np.cumsum(n[part] + min_words - 1))
        index = np.repeat(place[part] - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[index].view(np.int64)))
        columns = [owners.column(c).take(pa.array(row[part])) for c in ("doc_id", "text_key")]
        columns += [pa.array(x[part], t) for x, t in ((at, pa.int32()), (n, pa.int32()), (low, None), (head, None), (tail, None))]
        yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "text_key", "at", "n", "prefix", "head", "tail", "words"])


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of some stretches, and where each stretch starts among them."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[bounds[0]:bounds[-1]].view(np.uint64), bounds - bounds[0]


def tree_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """The node of the words' suffix tree that lies ``depth`` words deep above each suffix.

    Nodes are numbered from 0. They are found level by level, from the nodes of about half the
    depth above the suffix and above a later one. Suffixes shorter than ``depth`` are missing.
    """
    node, size = np.unique(words, return_inverse=True)[1], 1
    while size < depth:
        step = min(size, depth - size)
        if len(node) <= step:
            return node[:0]
        node = np.unique(node[:-step] * (node.max() + 1) + node[step:], return_inverse=True)[1]
        size += step
    return node


def _whole_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by prefix, dealt anew so that no prefix is spread over two of them."""
    held = None
    for batch in batches:
        if len(batch):
            held = batch if held is None else pa.concat_batches([held, batch])
            start = pc.index(held.column("prefix"), held.column("prefix")[-1]).as_py()
            if start:
                yield held.slice(0, start)
            held = held.slice(start)
    if held is not None:
        yield held


def _tree_repeats(stretches: DataFrame, min_words: int) -> DataFrame:
    """Runs of suffixes that meet one of a smaller ``doc_id`` in a node of ``min_words`` words."""
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_prefixes(batches):
            words, bounds = _lists(batch.column("words"))
            n = batch.column("n").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            node, owner = tree_nodes(words, min_words)[bounds[row] + nth], batch.column("doc_id").to_numpy()[row]
            first = np.full(node.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, node, owner)
            hit = np.flatnonzero(first[node] < owner)
            apart = np.ones(len(hit) + 1, bool)
            apart[1:-1] = (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)
            at = batch.column("at").to_numpy()[row] + nth
            begins, ends = hit[apart[:-1]], hit[apart[1:]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row[begins])) for c in ("doc_id", "text_key")),
                 *(pa.array(at[x], pa.int32()) for x in (begins, ends))], ["doc_id", "text_key", "first", "last"])

    return map_batches(stretches.repartition("prefix").sortWithinPartitions("prefix"), subtrees, _RUNS)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of ``min_words`` words that a document with a smaller id holds too.

    ``docs`` holds ``doc_id``, ``text`` and ``text_key``, which tells texts of one id apart. Returns
    the first two keys with ``firsts`` and ``lasts``: runs start at every word from one of the
    firsts to the last at the same place.
    """
    length = min(PREFIX, min_words)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, _, _, low, _ = _stretches(*word_hashes(batch.column("text")), min_words, length)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(low)], ["doc_id", "prefix"])

    held = staged(map_batches(docs.select("doc_id", "text"), prefixes, "doc_id long, prefix long"), "prefixes")
    shared = held.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("prefix")
    held = staged(held.join(sized(staged(shared, "shared-prefixes")), "prefix"), "held-prefixes")
    below = held.groupBy("doc_id").agg(F.collect_set("prefix").alias("prefixes"))
    below = F.broadcast(below) if held.count() <= BROADCAST_ROWS else below

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _stretch_rows(batch, *word_hashes(batch.column("text")), min_words, length, batch.column("prefixes"))

    def longer(length: int):
        def cut_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    yield from _stretch_rows(batch, *_lists(batch.column("words")), min_words, length)
        return cut_again

    source = docs.join(below, "doc_id").select("doc_id", "text_key", "text", "prefixes")
    rows, found, content = map_batches(source, cut, _STRETCHES), [], ["prefix", "head", "tail", "n"]
    while True:
        rows = staged(rows, "stretches")
        same = rows.groupBy(*content).agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
        rows = rows.join(sized(staged(same.drop("_last"), "equal-stretches")), content, "left")
        found.append(rows.where("doc_id > _first").select("doc_id", "text_key", F.col("at").alias("first"), (F.col("at") + F.col("n") - 1).alias("last")))
        if length == min_words:  # stretches are single suffixes now, and all equal ones are found
            break
        rows = rows.where("_first IS NULL OR doc_id = _first").drop("_first")
        common = rows.groupBy("prefix").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > TREE_ROWS).select("prefix")
        common = sized(staged(common, "common-prefixes"))
        found.append(_tree_repeats(rows.join(common, "prefix", "left_anti"), min_words))
        if common.isEmpty():
            break
        length = min(2 * length, min_words)
        rows = map_batches(rows.join(common, "prefix", "left_semi"), longer(length), _STRETCHES)
    runs = F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key").agg(runs)
            .select("doc_id", "text_key", F.col("runs")["first"].alias("firsts"), F.col("runs")["last"].alias("lasts")))


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word inside a run of ``min_words`` words that an earlier document holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay
    joined by one space. "Earlier" means a smaller ``doc_id``; repeats within one
    document stay. Runs are judged on the input, not on what is left. Null and
    empty texts have no words. Rows of one ``doc_id`` are one document's, each with a
    result of its own; rows without an id and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    docs, keys = docs.withColumn("text_key", F.xxhash64("text")), ["doc_id", "text_key"]
    again = sized(staged(copies(docs), "copies"))
    found = staged(repeated_runs(docs.join(again, keys, "left_anti"), min_words), "repeats")
    nothing = F.lit(None).cast("array<int>")
    lost = found.unionByName(again.select(*keys, nothing.alias("firsts"), nothing.alias("lasts")))
    lost = lost.withColumn("hit", F.lit(True))
    total = found.agg(F.count("*"), F.sum(F.size("firsts"))).first()
    lost = F.broadcast(lost) if total[0] + (total[1] or 0) + again.count() <= BROADCAST_ROWS else lost

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, firsts, lasts, hit in zip(*map(batch.column, ("text", "firsts", "lasts")), batch.column("hit").to_pylist()):
                words = text.as_py().encode().split()
                sizes.append(len(words))
                if hit and not firsts.is_valid:  # a copy as a whole
                    words = [] if len(words) >= min_words else words
                elif hit:
                    edge = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edge, firsts.values.to_numpy(), 1)
                    np.add.at(edge, lasts.values.to_numpy() + min_words, -1)
                    stays = np.cumsum(edge[:-1]) == 0
                    words = [w for w, stay in zip(words, stays) if stay]
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return map_batches(docs.join(lost, keys, "left").select("doc_id", "text", "firsts", "lasts", "hit"), cut,
                       "doc_id long, n_words long, n_removed long, text string")
