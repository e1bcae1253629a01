"""Hard-negative mining: for each anchor, near rows of other labels that are not too near.

Anchors are gathered in clusters of like direction. The angle between a row and a
cluster's centre, less the cluster's spread, is the least angle that the row can
have to any member, and so bounds its inner product with all of them. Each cluster
sorts the rows by that bound once; every member then walks the shared list from the
top and stops where the bound falls below what it still looks for. What lies further
down can't matter, so results are exact.

The rows are never moved: each task walks those of its own partition for a block of
anchors of bounded size, and only the few best finds of each anchor are shuffled.
Further anchors take further passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import map_batches, staged
from shoppulse.llm.vectors import longest, matrix, whole_vectors
from shoppulse.session import scratch_path

# Anchors of one pass (their vectors go to every task), members of a cluster at most,
# rows that share one sorted list, and rows that a walk takes at a time.
PASS_ANCHORS, CLUSTER, LIST_ROWS, STEP = 1 << 15, 256, 1 << 16, 2048

_FOUND = "query long, vec_id long, score long"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class _Cluster:
    """Searches of anchors that share a list: where each starts and what it looks for."""

    centre: np.ndarray  # unit vector
    spread: float       # largest angle between the centre and a member
    vectors: np.ndarray
    member: np.ndarray  # per search: its anchor's place in ``vectors``
    query: np.ndarray   # per search: its number
    anchor: np.ndarray  # per search: the anchor's vec_id
    label: np.ndarray
    low: np.ndarray     # lowest and highest score wanted
    high: np.ndarray


def _groups(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre and spread of each cluster of like directions."""
    vectors = vectors.astype(float)
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    centres = units[::max(1, CLUSTER // 2)]
    for _ in range(5):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    nearest = np.argmax(units @ centres.T, axis=1)
    found = []
    for k, centre in enumerate(centres):
        members = np.flatnonzero(nearest == k)
        for part in np.split(members, range(CLUSTER, len(members), CLUSTER)) if len(members) else []:
            cosines = (units[part] @ centre)[units[part].any(axis=1)]
            found.append((part, centre, float(np.arccos(np.clip(cosines.min(initial=1.0), -1, 1)))))
    return found


class _Finds:
    """The best ``count`` rows of each search so far: higher scores first, then smaller ids."""

    def __init__(self, cluster: _Cluster, count: int):
        self.count, self.least = count, cluster.low.copy()
        self.search, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        search, ids, scores = (np.concatenate(x) for x in (
            (self.search, search), (self.ids, ids), (self.scores, scores.astype(np.int64))))
        order = np.lexsort((ids, -scores, search))
        search, ids, scores = search[order], ids[order], scores[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        last = rank == self.count - 1
        self.least[search[last]] = scores[last]
        kept = rank < self.count
        self.search, self.ids, self.scores = search[kept], ids[kept], scores[kept]


def _walk(cluster: _Cluster, finds: _Finds, same_label: bool, ids: np.ndarray, labels: np.ndarray,
          rows: np.ndarray) -> None:
    """Walk one list of rows for all searches of a cluster, until none can find more."""
    lengths = np.linalg.norm(rows.astype(float), axis=1)
    angles = np.arccos(np.clip(rows @ cluster.centre / np.maximum(lengths, 1e-9), -1, 1))
    reach = lengths * np.cos(np.maximum(angles - cluster.spread, 0))
    order = np.argsort(-reach)
    size = np.linalg.norm(cluster.vectors.astype(float), axis=1)[cluster.member]
    for at in range(0, len(order), STEP):
        # Rounding can't close a search too early: bounds are raised a little, and equal scores still count.
        bound = size * reach[order[at]]
        open_ = np.flatnonzero((bound + np.abs(bound) * 1e-6 + 1 >= finds.least) & (cluster.low <= cluster.high))
        if not len(open_):
            return
        part = order[at:at + STEP]
        members, place = np.unique(cluster.member[open_], return_inverse=True)
        scores = (cluster.vectors[members] @ rows[part].T)[place]
        wanted = (scores >= finds.least[open_, None]) & (scores <= cluster.high[open_, None])
        wanted &= (labels[part] == cluster.label[open_, None]) == same_label
        if same_label:
            wanted &= ids[part] != cluster.anchor[open_, None]
        i, j = np.nonzero(wanted)
        if len(i):
            finds.add(open_[i], ids[part[j]], scores[i, j])


def _search(rows: DataFrame, clusters: list[_Cluster], width: int, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` rows of each search: ``query``, ``vec_id``, ``score`` and ``rank`` from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(clusters)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, n = [], 0
        for batch in batches:
            held, n = [*held, batch], n + len(batch)
            if n >= LIST_ROWS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, n = [], 0
        if n:
            yield pa.Table.from_batches(held).combine_chunks()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finds = [_Finds(c, count) for c in shared.value]
        for table in lists(batches):
            ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = matrix(table.column("vector").chunk(0), width)
            for cluster, found in zip(shared.value, finds):
                _walk(cluster, found, same_label, ids, labels, vectors)
        for cluster, found in zip(shared.value, finds):
            yield pa.RecordBatch.from_pydict({"query": cluster.query[found.search], "vec_id": found.ids,
                                              "score": found.scores})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (map_batches(rows, find, _FOUND).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """For each anchor and near row of its label, the best rows of other labels that are clearly less near.

    A score is the inner product of two vectors whose components x are ``floor(scale * x)``.
    ``anchors`` picks the anchors among the rows. Each gets its ``positives`` best other rows
    of the same label, and for each of these the ``negatives`` best rows of other labels that
    score ``low`` to ``high`` percent of it. Equal scores go to the smaller ``vec_id``.

    Rows without an id, a label or a finite vector take no part. Shorter vectors count as
    filled up with zeros. A repeated row is one row more to find, but an anchor is mined once
    (under the smallest of its labels and vectors). Other columns are ignored; an empty table gives no rows.
    """
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col(vector).alias("vector"),
                       F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = staged(whole_vectors(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), "vector", scale), "vectors")
    width = longest(rows, "vector")
    chosen = staged(rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
                    .select("vec_id", "a.*"), "anchors")
    rows = rows.select("vec_id", "label", "vector")
    spark, out = rows.sparkSession, scratch_path(rows.sparkSession, "negatives")
    spark.createDataFrame([], _MINED).write.parquet(out)
    last = None
    while True:
        left = chosen if last is None else chosen.where(F.col("vec_id") > last)
        table = left.orderBy("vec_id").limit(PASS_ANCHORS).toArrow()
        if not len(table):
            return spark.read.schema(_MINED).parquet(out)
        ids = table.column("vec_id").to_numpy()
        vectors = matrix(table.column("vector").combine_chunks(), width)
        _mine(rows, ids, table.column("label").to_numpy(), vectors, positives, negatives, low, high).write.mode(
            "append").parquet(out)
        last = int(ids[-1])


def _mine(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: int, negatives: int,
          low: int, high: int) -> DataFrame:
    """Both searches for one block of anchors; ``positives`` rows an anchor come back in between."""
    width, groups = vectors.shape[1], _groups(vectors)
    every = np.iinfo(np.int64)

    def clusters(anchor: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[_Cluster]:
        """One search per element of ``anchor`` (places in the block, ascending)."""
        found = []
        for members, centre, spread in groups:
            start, end = np.searchsorted(anchor, members), np.searchsorted(anchor, members, "right")
            query = np.concatenate([np.arange(a, b) for a, b in zip(start, end)])
            member = np.repeat(np.arange(len(members)), end - start)
            found.append(_Cluster(centre, spread, vectors[members], member, query, ids[anchor[query]],
                                  labels[anchor[query]], least[query], most[query]))
        return found

    n = len(ids)
    near = _search(rows, clusters(np.arange(n), np.full(n, every.min), np.full(n, every.max)), width, positives, True)
    near = near.orderBy("query", "rank").toArrow()
    anchor, positive, score = (near.column(c).to_numpy() for c in ("query", "vec_id", "score"))
    wide = score.astype(object)  # percentages of large scores may pass a long
    least, most = (np.array(x, np.int64) for x in (-(-wide * low // 100), wide * high // 100))
    found = _search(rows, clusters(anchor, least, most), width, negatives, False)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "query": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
    return found.join(pairs, "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
