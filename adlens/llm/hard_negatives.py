"""Hard negatives by best-first search in R-trees packed by Sort-Tile-Recursive.

A hard negative is a vector with another label that scores nearly as high against an
anchor as a vector with the anchor's own label does.  So the search runs twice: for the
best vectors of the same label, then for the best ones of other labels within a window of
scores that each of them sets.

Vectors are dealt to a fixed number of shards, sorted by their first coordinate and
packed into small R-trees as they stream by.  The bounding box of a node gives an interval
for the inner product of everything in it with an anchor.  Nodes wait in a queue, the
highest interval first, and are dropped where no anchor can use them: outside the
window, or strictly below the k-th best score so far.  That score goes on from tree to tree,
so a task returns at most k vectors for each window, however many it reads.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import LEAST, MOST, inner_products
from adlens.session import stage_table

# Anchors that search together, parts that the vectors are dealt to, and vectors in one tree.
ANCHOR_BLOCK, SHARDS, TREE = 4096, 16, 8192
# Vectors in a leaf, children of a node, and coordinates that are used for packing.
LEAF, FANOUT, PACKED = 64, 8, 3
# Results that a task holds before it reduces them to the best.
HELD = 1 << 20


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """floor(scale * component), one row per vector; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


class PackedTree:
    """An R-tree over vectors: boxes of ``low`` and ``high`` coordinates, the root last."""

    def __init__(self, vectors: np.ndarray):
        spread = np.argsort(-vectors.std(axis=0), kind="stable")[:PACKED]
        self.leaves = list(_tiles(vectors, np.arange(len(vectors)), list(spread)))
        self.children: list[range | None] = [None] * len(self.leaves)
        low, high = [vectors[x].min(axis=0) for x in self.leaves], [vectors[x].max(axis=0) for x in self.leaves]
        level = range(len(self.leaves))
        while len(level) > 1:
            parts = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
            low += [np.min(low[p.start:p.stop], axis=0) for p in parts]
            high += [np.max(high[p.start:p.stop], axis=0) for p in parts]
            level = range(level.stop, level.stop + len(parts))
            self.children += parts
        self.low, self.high = np.array(low), np.array(high)


def _tiles(vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> Iterator[np.ndarray]:
    """Cut rows into slabs along one coordinate after the other, down to leaves."""
    if len(rows) <= LEAF:
        yield rows
        return
    leaves = -(-len(rows) // LEAF)
    slabs = round(leaves ** (1 / len(coordinates))) if len(coordinates) > 1 else leaves
    if coordinates:
        rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    size = -(-leaves // max(1, slabs)) * LEAF
    for start in range(0, len(rows), size):
        yield from _tiles(vectors, rows[start:start + size], coordinates[1:] or coordinates)


class WindowSearch:
    """The ``k`` best vectors in each of some windows of scores, over any number of trees.

    Window i belongs to row ``of[i]`` of ``anchors``, in ascending order, and takes scores from
    ``low[i]`` to ``high[i]``.  ``labels`` are those of the anchors; vectors must have the same one, or another.
    """

    def __init__(self, anchors, keys, labels, of, low, high, k: int, same_label: bool):
        self.anchors, self.keys, self.labels = anchors, keys, labels
        self.of, self.low, self.high, self.k, self.same_label = of, low, high, k, same_label
        self.best = np.full((len(of), k), LEAST)
        self.found: list[tuple[np.ndarray, ...]] = []
        self.held = 0

    def add(self, vectors: np.ndarray, keys: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Search one more set of vectors."""
        width = max(vectors.shape[1], self.anchors.shape[1])
        vectors, anchors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, self.anchors))
        tree = PackedTree(vectors)
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        most = up @ tree.high.T + down @ tree.low.T
        least = up @ tree.low.T + down @ tree.high.T
        slack = 1e-9 * (np.abs(most) + np.abs(least)) + 1e-6
        most, least = most + slack, least - slack
        queue = [(0.0, len(tree.children) - 1)]
        while queue:
            node = heapq.heappop(queue)[1]
            live = np.flatnonzero((most[self.of, node] >= np.maximum(self.low, self.best[:, 0])) & (least[self.of, node] <= self.high))
            if not len(live):
                continue
            if tree.children[node] is not None:
                for child in tree.children[node]:
                    heapq.heappush(queue, (-most[self.of[live], child].max(), child))
                continue
            leaf = tree.leaves[node]
            rows, place = np.unique(self.of[live], return_inverse=True)
            scores = inner_products(anchors[rows], vectors[leaf])
            usable = (self.labels[rows, None] == labels[leaf]) == self.same_label
            scores[~usable | (self.keys[rows, None] == keys[leaf])] = LEAST
            scores = scores[place]
            floor = np.maximum(np.maximum(self.low[live], self.best[live, 0]), LEAST + 1)
            good = (scores >= floor[:, None]) & (scores <= self.high[live, None])
            some = good.any(axis=1)
            live, good, scores = live[some], good[some], scores[some]
            if not len(live):
                continue
            window, column = np.nonzero(good)
            self.found.append((live[window], ids[leaf[column]], keys[leaf[column]], scores[window, column]))
            both = np.concatenate([self.best[live], np.where(good, scores, LEAST)], axis=1)
            self.best[live] = np.sort(np.partition(both, -self.k, axis=1)[:, -self.k:], axis=1)
            self.held += len(window)
            if self.held > HELD:
                self.found = [self.result()]
                self.held = len(self.found[0][0])

    def result(self) -> tuple[np.ndarray, ...]:
        """(window, id, key, score) of the best so far; ties go to the smaller id, then key."""
        if not self.found:
            return (np.empty(0, np.int64),) * 4
        window, ids, keys, score = map(np.concatenate, zip(*self.found, strict=True))
        order = np.lexsort((keys, ids, -score, window))
        window, ids, keys, score = window[order], ids[order], keys[order], score[order]
        kept = np.arange(len(window)) - np.searchsorted(window, window) < self.k
        return window[kept], ids[kept], keys[kept], score[kept]


def best_in_windows(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool, scale: float) -> DataFrame:
    """The ``k`` best vectors in every window of scores of every anchor.

    ``vectors`` has ``key`` (unique), ``id``, ``label`` and ``vector``; ``anchors`` as well, and
    the arrays ``low`` and ``high``, one item per window.  Returns ``key``, ``window`` (from 0),
    ``rank`` (from 1), ``id`` and ``score``.
    """
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    no_window = F.array().cast("array<long>")
    dealt = anchors.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"), every(SHARDS).alias("shard"),
                           F.lit(False).alias("searched"), "key", "id", "label", "vector", "low", "high").unionByName(
        vectors.select(every(blocks).alias("block"), F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int").alias("shard"),
                       F.lit(True).alias("searched"), "key", "id", "label", "vector", no_window.alias("low"), no_window.alias("high")))
    order = ["block", "shard", "searched"]
    dealt = dealt.repartition("block", "shard").sortWithinPartitions(*order, F.get("vector", F.lit(0)), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, at = None, None
        for group, rows in _runs(batches, order):
            if group[:2] != at:
                if search:
                    yield _found(search)
                search, at = None, group[:2]
            columns = [whole_numbers(rows["vector"], scale), *(rows[c].to_numpy() for c in ("key", "id", "label"))]
            if group[2]:
                if search:
                    search.add(*columns)
            else:
                low, high = (rows[c].flatten().to_numpy() for c in ("low", "high"))
                sizes = np.diff(rows["low"].offsets.to_numpy())
                search = WindowSearch(columns[0], columns[1], columns[3], np.repeat(np.arange(len(sizes)), sizes), low, high, k, same_label)
        if search:
            yield _found(search)

    found = dealt.select(*order, "key", "id", "label", "vector", "low", "high").mapInArrow(
        run, "key long, window long, id long, other long, score long")
    rank = F.row_number().over(Window.partitionBy("key", "window").orderBy(F.desc("score"), "id", "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("key", "window", "rank", "id", "score")


def _found(search: WindowSearch) -> pa.RecordBatch:
    window, ids, keys, score = search.result()
    place = window - np.searchsorted(search.of, search.of[window])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (search.keys[search.of[window]], place, ids, keys, score)],
                                      ["key", "window", "id", "other", "score"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Rows with equal ``keys`` in a row: all anchors of a group at once, vectors in sets of up to TREE."""
    held: list[pa.RecordBatch] = []
    group, size = None, 0
    for batch in batches:
        marks = np.stack([batch[k].to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
        starts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if start == end:
                continue
            here = tuple(marks[:, start])
            if held and (here != group or (group[2] and size + end - start > TREE)):
                yield group, pa.concat_batches(held)
                held, size = [], 0
            group, size = here, size + end - start
            held.append(batch.slice(start, end - start))
    if held:
        yield group, pa.concat_batches(held)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Vectors of other labels that score nearly as high against an anchor as its best ones of the same label.

    Components count as floor(scale * x), and a score is the inner product with the anchor.
    For every row that satisfies ``is_anchor`` and each of its ``positives`` best other rows of the same label, the
    ``negatives`` best rows of other labels are returned whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's, both included.  Ties go to the
    smaller id.  Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector, or with a NULL or non-finite component, take
    no part.  Rows that share an id count one by one.  Vectors of unequal size are compared as
    if zeros followed the shorter one, and scores beyond 64 bits count as the largest or smallest such number.
    """
    bad = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = stage_table(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad).select(
            F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor")),
        "hard_negatives")
    anchors = usable.where("is_anchor").drop("is_anchor")
    everything = [F.array(F.lit(x).cast("long")).alias(name) for name, x in (("low", LEAST), ("high", MOST))]
    best = stage_table(best_in_windows(anchors.select("*", *everything), usable, positives, True, scale), "hard_negatives")

    score = F.col("score").cast("decimal(38,0)")
    limits = best.select("key", F.struct(
        "rank", F.ceil(score * least_percent / 100).cast("long").alias("low"),
        F.floor(score * most_percent / 100).cast("long").alias("high")).alias("limit"))
    windows = limits.groupBy("key").agg(F.array_sort(F.collect_list("limit")).alias("w"))
    windowed = stage_table(anchors.join(windows, "key").select(
        *anchors.columns, F.col("w.low").alias("low"), F.col("w.high").alias("high")), "hard_negatives")
    found = best_in_windows(windowed, usable, negatives, False, scale)
    return (found.join(best.select("key", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["key", "window"])
            .join(windowed.select("key", F.col("id").alias("anchor_id")), "key")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
