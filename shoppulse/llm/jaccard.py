"""N-gram Jaccard join: documents whose sets of word shingles are nearly equal.

Which documents can meet. In any common order of all shingles, two sets with a
Jaccard similarity of ``t`` share one among the first ``n - ceil(t n) + 1`` of each.
Documents are therefore gathered around every such shingle, in blocks named by the
smallest ``doc_id`` there. The order puts the most common shingles last, so a
passage found everywhere gathers nobody; any order gives the same links.

Inside a block. Shingles are hashed into groups, and the group counts of a set are
a point. Points are packed into an R-tree of boxes. The overlap of two sets is at
most the sum of the smaller counts, so whole boxes and then single points are passed
over; the pairs left are verified on the sets themselves. Longer sets have more groups,
or chance alone would fill them alike. Every document is first held against the one
that names the block, if their sizes allow a link. What isn't linked to it meets the
block's other documents in cells of bounded size, however large the block is. Documents
that share shingles with the block's first alone, or that none of the others comes near
in size, are left out there. Documents that links already connect are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import copies, importable, map_batches, sized, staged
from shoppulse.llm.graph import components
from shoppulse.llm.hashing import run_hashes, word_hashes

SHINGLE = 5
PERCENT = 75
COMMON = 100_000  # shingles that sort last; decides speed only
GROUPS, MOST_GROUPS = 256, 8_192  # more groups bound the overlap more tightly
CELL_DOCS = 1_000
LEAF = 16


def shingle_sets(texts: pa.Array, n: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    words, bounds = word_hashes(texts, fold_case=True)
    runs, sets = run_hashes(words, n), []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            sets.append(np.unique(runs[a:b - n + 1]))
        else:
            sets.append(run_hashes(words[a:b], int(b - a), 2) if b > a else words[:0])
    return sets


def _common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """At most ``COMMON`` shingles, those that the most documents hold, as far as they repeat within a batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(np.concatenate(shingle_sets(batch.column(0), n)), return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": found[times > 1].view(np.int64), "n": times[times > 1]})

    held = staged(map_batches(docs.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    # The least count is found first, so that no more than these shingles are ever sent to the driver.
    least, left = None, COMMON
    for row in held.groupBy("n").agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).toLocalIterator():
        left -= row["shingles"]
        if left < 0:
            break
        least = row["n"]
    top = held.where(F.col("n") >= F.lit(least).cast("long")).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each group: about four, if the set is large."""
    groups = GROUPS
    while groups < MOST_GROUPS and groups * 4 < len(shingles):
        groups *= 2
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint16)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts over fewer groups."""
    return counts.reshape(-1, groups).sum(axis=0, dtype=np.int64)


def may_match(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the group counts of two sets leave room for the overlap that a link needs."""
    groups = min(len(a), len(b))
    a, b = folded(a, groups), folded(b, groups)
    return (100 + percent) * np.minimum(a, b).sum() >= percent * (a.sum() + b.sum())


def packed_counts(counts: np.ndarray) -> bytes:
    """Group counts behind a byte that tells their width: one byte each, if all fit."""
    width = 1 if counts.max(initial=0) < 256 else 2
    return bytes([width]) + counts.astype(f"u{width}").tobytes()


def stored_counts(column: pa.Array) -> list[np.ndarray]:
    """The group counts that :func:`packed_counts` wrote."""
    return [np.frombuffer(b, f"u{b[0]}", offset=1) for b in column.to_pylist()]


class CountTree:
    """An R-tree over the group counts of shingle sets."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.sizes = self.points.sum(axis=1)
        self.order = np.lexsort((self.points[:, 0], self.sizes))
        self.levels = [(self.points[self.order], self.sizes[self.order])]  # upper corners and least sizes of boxes
        while len(self.levels[-1][0]) > LEAF:
            corner, least = self.levels[-1]
            at = np.arange(0, len(corner), LEAF)
            self.levels.append((np.maximum.reduceat(corner, at), np.minimum.reduceat(least, at)))

    def near(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Sets whose overlap with a point's set may suffice, by the sum of the smaller counts."""
        size, at = point.sum(), np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corner, least = self.levels[depth]
            both = np.minimum(corner[at], point).sum(axis=1)
            at = at[(100 + percent) * both >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def near_sets(asking: list[np.ndarray], others: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places in two lists of group counts: one that asks, and the others that it may be linked to."""
    def by_groups(counts: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
        groups = np.array([len(c) for c in counts], np.int64)
        return [(int(g), np.flatnonzero(groups == g)) for g in np.unique(groups)]

    for most, rows in by_groups(others):
        for own, queries in by_groups(asking):
            groups = min(most, own)
            tree = CountTree(np.array([folded(others[i], groups) for i in rows]))
            for i in queries:
                yield int(i), rows[tree.near(folded(asking[i], groups), percent)]


def _links(rest: list[np.ndarray], others: list[np.ndarray], rest_groups: list[int], other_groups: list[int],
           percent: int) -> list[tuple[int, int]]:
    """Links between two lists of sets, as many as are needed to connect what is linked.

    Sets of one group are connected already.
    """
    group, found = {g: g for g in [*rest_groups, *other_groups]}, []

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    for i, near in near_sets([group_counts(s) for s in rest], [group_counts(s) for s in others], percent):
        for j in near:
            a, b = root(rest_groups[i]), root(other_groups[j])
            if a != b and _similar(rest[i], others[j], percent):
                group[a] = b
                found.append((i, int(j)))
    return found


def _blocks(held: DataFrame) -> DataFrame:
    """Documents around each shared shingle, from rows of ``doc_id`` and ``shingle``.

    ``block`` is the smallest ``doc_id`` there, ``doc_id`` each other one. ``others`` tells
    whether they share a shingle with a third document.
    """
    shared = (held.groupBy("shingle").agg(F.min("doc_id").alias("block"), F.count("*").alias("n")).where("n > 1")
              .select("shingle", "block", (F.col("n") > 2).alias("others")))
    return held.join(shared, "shingle").where("doc_id > block").groupBy("block", "doc_id").agg(F.max("others").alias("others"))


def _of_like_size(members: DataFrame, percent: int) -> DataFrame:
    """Members of blocks that hold another one whose ``n_shingles`` allows a link.

    The next smaller or larger size decides, so only the different sizes of a block are sorted.
    """
    size, by_size = F.col("n_shingles"), Window.partitionBy("block").orderBy("n_shingles")
    sizes = members.groupBy("block", "n_shingles").agg(F.count("*").alias("n")).select(
        "block", "n_shingles", "n", F.lag(size).over(by_size).alias("smaller"), F.lead(size).over(by_size).alias("larger"))
    alike = sizes.where((F.col("n") > 1) | (100 * F.col("smaller") >= percent * size) | (100 * size >= percent * F.col("larger")))
    return members.join(alike, ["block", "n_shingles"], "left_semi")


def similar_documents(docs: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Two documents are linked if their sets of lower-cased ``n``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. Null and empty texts have no
    shingles and are alone. Rows of one ``doc_id`` are expected once; rows without an
    id and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    again = staged(copies(worded), "copies")
    single = worded.join(sized(again), "doc_id", "left_anti")
    common = _common_shingles(single, n)

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, prefixes = shingle_sets(batch.column(1), n), []
            for s, copy in zip(found, batch.column(2).to_pylist()):
                first = 0 if copy else len(s) - (percent * len(s) + 99) // 100 + 1
                late = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s if len(common) else np.zeros(len(s), bool)
                prefixes.append(np.concatenate((s[~late], s[late]))[:first])
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64))),
                 pa.array([packed_counts(group_counts(s)) for s in found], pa.binary())],
                ["doc_id", "n_shingles", "prefix", "counts"])

    # The shingles of all texts are found once here; copies only have their number counted.
    marked = docs.join(sized(staged(again.select("doc_id", F.lit(True).alias("copy")).distinct(), "copy-ids")), "doc_id", "left")
    profiles = staged(map_batches(marked.select("doc_id", "text", F.coalesce("copy", F.lit(False))), profiled,
                                  "doc_id long, n_shingles long, prefix array<long>, counts binary"), "profiles")
    sizes = profiles.select("doc_id", "n_shingles")
    members = staged(_blocks(profiles.select("doc_id", F.explode("prefix").alias("shingle"))).join(sizes, "doc_id"), "blocks")
    meeting = staged(_of_like_size(members.where("others"), percent).select("block", "doc_id"), "meeting-others")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shingle_sets(batch.column(1), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in found], pa.binary())], ["doc_id", "shingles"])

    def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
        return rows.join(sized(staged(ids.distinct(), "ids")), "doc_id", "left_semi")

    def sets_of(ids: DataFrame) -> DataFrame:
        """Shingle sets are read anew for the few documents that a bound leaves, never kept for all."""
        return staged(map_batches(only(single, ids), packed, "doc_id long, shingles binary"), "shingle-sets")

    both_ends = lambda pairs: pairs.select("doc_id").union(pairs.select("block"))

    def with_first(rows: DataFrame, table: DataFrame) -> DataFrame:
        column = table.columns[1]
        firsts = table.select(F.col("doc_id").alias("block"), F.col(column).alias("first"))
        return rows.join(table, "doc_id").join(firsts, "block").select("block", "doc_id", "first", column)

    least, most = F.least("first", "n_shingles"), F.greatest("first", "n_shingles")
    alike = staged(members.join(sizes.toDF("block", "first"), "block").where(100 * least >= percent * most)
                   .select("block", "doc_id"), "alike-sizes")
    compared = both_ends(alike).union(meeting.select("doc_id"))
    sketches = staged(only(profiles.select("doc_id", "counts"), compared), "sketches")

    def pairs_where(test: Callable, batch: pa.RecordBatch, ends: Iterator[tuple]) -> pa.RecordBatch:
        return batch.select(["block", "doc_id"]).filter(pa.array([bool(test(a, b, percent)) for a, b in ends], pa.bool_()))

    def near_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pairs_where(may_match, batch, zip(stored_counts(batch.column("first")), stored_counts(batch.column("counts"))))

    def against_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lambda column: (np.frombuffer(x.as_buffer(), np.uint64) for x in column)
        for batch in batches:
            yield pairs_where(_similar, batch, zip(of(batch.column("first")), of(batch.column("shingles"))))

    pair = "block long, doc_id long"
    near = staged(map_batches(with_first(alike, sketches), near_first, pair), "near-first")
    linked = staged(map_batches(with_first(near, sets_of(both_ends(near))), against_first, pair).distinct(), "first-links")
    joined = staged(components(linked.select(F.col("block").alias("a"), F.col("doc_id").alias("b"))), "first-groups")
    star = staged(meeting.join(linked.withColumn("linked", F.lit(True)), ["block", "doc_id"], "left")
                  .select("block", "doc_id", F.coalesce("linked", F.lit(False)).alias("linked")), "stars")

    # Blocks with documents that are not linked to the first: those meet all others, cell by cell.
    sizes = star.groupBy("block").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("apart")).where("n > 1 AND apart > 0")
    cells = lambda count: F.ceil(F.col(count) / CELL_DOCS).cast("int")
    sizes = staged(sizes.select("block", cells("n").alias("columns"), cells("apart").alias("rows")), "open-blocks")
    part = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    open_star = (star.join(sizes, "block").join(sized(joined), "doc_id", "left")
                 .withColumn("group", F.coalesce("component_id", "doc_id")))
    every = open_star.select("block", "doc_id", "group", part("columns").alias("column"),
                             F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.lit(False).alias("asks"))
    asking = open_star.where("NOT linked").select(
        "block", "doc_id", "group", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), part("rows").alias("row"),
        F.lit(True).alias("asks"))
    cell = ["block", "row", "column"]
    gathered = every.unionByName(asking).join(sketches, "doc_id")

    def possible(cell: pa.Table) -> pa.Table:
        """The documents of a cell that the bound leaves a partner there."""
        group, asks = cell.column("group").to_numpy(), cell.column("asks").to_numpy(zero_copy_only=False)
        counts = stored_counts(cell.column("counts"))
        rest, others, stays = np.flatnonzero(asks), np.flatnonzero(~asks), np.zeros(len(asks), bool)
        for i, near in near_sets([counts[r] for r in rest], [counts[o] for o in others], percent):
            found = others[near]
            found = found[group[found] != group[rest[i]]]
            stays[found] = True
            stays[rest[i]] |= len(found) > 0
        return cell.select(["block", "row", "column", "doc_id", "group", "asks"]).filter(pa.array(stays))

    importable(docs.sparkSession)
    left = staged(gathered.groupBy(*cell).applyInArrow(possible, "block long, row int, column int, doc_id long, group long, asks boolean"), "cells")
    filled = left.join(sets_of(left.select("doc_id")), "doc_id")

    def meet(cell: pa.Table) -> pa.Table:
        ids, asks = cell.column("doc_id").to_numpy(), cell.column("asks").to_numpy(zero_copy_only=False)
        found = [np.frombuffer(b, np.uint64) for b in cell.column("shingles").to_pylist()]
        rest, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        group = cell.column("group").to_pylist()
        links = _links([found[r] for r in rest], [found[o] for o in others], [group[r] for r in rest], [group[o] for o in others], percent)
        return pa.table({"a": pa.array([int(ids[rest[i]]) for i, _ in links], pa.int64()),
                         "b": pa.array([int(ids[others[j]]) for _, j in links], pa.int64())})

    late = filled.groupBy(*cell).applyInArrow(meet, "a long, b long")
    edges = joined.select(F.col("component_id").alias("a"), F.col("doc_id").alias("b")).unionByName(late).unionByName(
        again.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = components(edges)

    return (profiles.select("doc_id", "n_shingles").join(sized(groups), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents that are the first of their component, with their columns unchanged."""
    found = similar_documents(docs, n, percent).where("doc_id > component_id").select("doc_id")
    return docs.join(sized(staged(found, "near-copies")), "doc_id", "left_anti").select(docs.columns)
