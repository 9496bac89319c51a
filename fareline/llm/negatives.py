"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive.

All vectors are packed into R-trees by sort-tile-recursive packing. The bounding box of a node gives an interval for each
coordinate's part of an inner product, and so bounds for all scores below the node. Each anchor searches a tree from the
node with the highest bound on; nodes outside its windows of scores, or strictly below its k-th best one, are not opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import checkpoint_root

from .blocks import column

TREE_ROWS = 20_000  # vectors of one tree, which is one task
LEAF, FANOUT = 128, 8
SENT_VALUES = 2_000_000  # coordinates of the anchors that go to all tasks at a time, 16 MB; more anchors take more passes
EXACT = 2**53  # inner products below are exact in floating point
ALL = (-(2**63), 2**63 - 1)


def tiled(values: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The rows in sort-tile-recursive order: cut into slabs along the first axis, each slab along the next."""
    leaves = ceil(len(rows) / LEAF)
    rows = rows[np.argsort(values[rows, axes[0]], kind="stable")] if len(axes) else rows
    if leaves <= 1 or len(axes) < 2:
        return rows
    slabs = ceil(leaves ** (1 / len(axes)))
    size = LEAF * ceil(leaves / slabs)
    return np.concatenate([tiled(values, rows[i : i + size], axes[1:]) for i in range(0, len(rows), size)])


class Tree:
    """An R-tree over packed vectors. Level 0 has the leaves' boxes, each further one those of `FANOUT` nodes below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        axes = np.argsort(-values.std(axis=0), kind="stable")[:3] if len(values) else np.zeros(0, int)
        order = tiled(values, np.arange(len(ids)), axes)
        self.ids, self.labels = ids[order], labels[order]
        self.largest = int(np.abs(values).max(initial=0))
        self.whole, self.values = values[order], values[order].astype(np.float64)
        self.levels, low, high, step = [], self.values, self.values, LEAF
        while len(low) > 1 or not self.levels:
            firsts = np.arange(0, len(low), step)
            low, high, step = np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts), FANOUT
            self.levels.append((low, high))

    def search(self, anchor: int, vector: np.ndarray, label: int, same: bool, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the k best rows of the same or of other labels as (score, id), ties by smaller id."""
        width = self.values.shape[1]
        vector = np.pad(vector[:width], (0, max(0, width - len(vector))))
        exact = width * self.largest * int(np.abs(vector).max(initial=0)) < EXACT
        slack = 0.0 if exact else 1e-9
        near, up, down = vector.astype(np.float64), np.maximum(vector, 0).astype(np.float64), np.minimum(vector, 0).astype(np.float64)
        best: list[list[tuple[int, int]]] = [[] for _ in windows]  # (score, -id), the best first
        least = [low for low, _ in windows]

        def bounds(level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
            low, high = (box[nodes] for box in self.levels[level])
            most, fewest = high @ up + low @ down, low @ up + high @ down
            extra = slack * (np.abs(most) + np.abs(fewest) + self.largest * np.abs(near).sum())
            return most + extra, fewest - extra

        top = len(self.levels) - 1
        queue = [(-most, fewest, top, i) for i, (most, fewest) in enumerate(zip(*(x.tolist() for x in bounds(top, slice(None)))))]
        heapq.heapify(queue)
        while queue:
            most, fewest, level, node = heapq.heappop(queue)
            if -most < min(least):
                break
            wanted = [i for i, (_, high) in enumerate(windows) if -most >= least[i] and fewest <= high]
            if not wanted:
                continue
            if level:
                first = node * FANOUT
                for i, (most, fewest) in enumerate(zip(*(x.tolist() for x in bounds(level - 1, slice(first, first + FANOUT))))):
                    heapq.heappush(queue, (-most, fewest, level - 1, first + i))
                continue
            leaf = slice(node * LEAF, (node + 1) * LEAF)
            scores = (self.values[leaf] @ near).astype(np.int64) if exact else self.whole[leaf] @ vector
            fits = (self.labels[leaf] == label) == same
            fits &= (self.ids[leaf] != anchor) & (scores >= min(least[i] for i in wanted)) & (scores <= max(windows[i][1] for i in wanted))
            pairs = list(zip(scores[fits].tolist(), (-self.ids[leaf][fits]).tolist()))
            for i in wanted if pairs else ():
                low, high = windows[i]
                best[i] = heapq.nlargest(k, best[i] + [pair for pair in pairs if least[i] <= pair[0] <= high])
                least[i] = best[i][-1][0] if len(best[i]) == k else low
        return [[(score, -negated) for score, negated in found] for found in best]


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """`vec_id`, `label` and `vector`, each coordinate times `scale` rounded down, without rows that lack any of it.

    Rows with a null label or vector, or with a coordinate that is null, infinite or not a number, are left out.
    """
    number = lambda x: F.coalesce((x.cast("double") > float("-inf")) & (x.cast("double") < float("inf")), F.lit(False))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", number)
    return rows.filter(fit).select("vec_id", F.col("label").cast("long").alias("label"),
                                   F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    full = np.zeros((len(sizes), max(1, int(sizes.max(initial=0)))), np.int64)
    full[np.arange(full.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return full


def packed_trees(rows: DataFrame, tree_rows: int) -> DataFrame:
    """The rows cut along label and first coordinate into parts for one tree each, written once."""
    trees = max(1, ceil(rows.count() / tree_rows))
    return rows.repartitionByRange(trees, "label", F.get("vector", F.lit(0)), "vec_id").checkpoint()


def best_of(trees: DataFrame, anchors: list[tuple], same: bool, k: int) -> DataFrame:
    """The k best rows for each window of each anchor, a tuple of id, vector, label and windows: `anchor`, `window`, `score`, `vec_id`, `rank`."""
    sent = trees.sparkSession.sparkContext.broadcast(anchors)  # at most SENT_VALUES coordinates

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        tree = Tree(column(table, "vec_id").to_numpy(), column(table, "label").to_numpy(), matrix(column(table, "vector")))
        found = [(place, window, score, own) for place, (anchor, vector, label, windows) in enumerate(sent.value)
                 for window, best in enumerate(tree.search(anchor, vector, label, same, windows, k)) for score, own in best]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 4, ["anchor", "window", "score", "vec_id"])

    found = trees.mapInArrow(search, "anchor long, window long, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   tree_rows: int = TREE_ROWS) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `rows` has `vec_id`, `label` and `vector` (whole numbers), as `whole_vectors` makes them. Scores are inner products.
    An anchor's positives are the first `positives` other rows of its label; for each, the first `negatives` rows of other
    labels are returned whose score is `low` to `high` hundredths of the positive's. Higher scores come first, then smaller
    ids. Rows that are equal throughout count once; rows with the anchor's id are no partners of it. Coordinates that a
    vector lacks count as zero. Scores must fit into 64 bits.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    trees = packed_trees(rows.select("vec_id", "label", "vector").distinct(), tree_rows)
    anchors = trees.filter(is_anchor)
    parts = max(1, ceil((anchors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) / SENT_VALUES))
    result = None
    for part in range(parts):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).orderBy("vec_id", "label", "vector").collect()
        queries = [(row.vec_id, np.array(row.vector, np.int64), row.label) for row in own]
        near = best_of(trees, [(*query, [ALL]) for query in queries], True, positives).orderBy("anchor", "rank").collect()
        windows: list[list[tuple[int, int]]] = [[] for _ in queries]
        for row in near:
            windows[row.anchor].append((-(-low * row.score // 100), high * row.score // 100))
        searched = [(*query, window) for query, window in zip(queries, windows)]
        found = best_of(trees, searched, False, negatives).withColumnsRenamed({"score": "negative_score", "vec_id": "negative_id"})
        pairs = [(row.anchor, row["rank"] - 1, queries[row.anchor][0], row.vec_id, row.score) for row in near]
        named = spark.createDataFrame(pairs, "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        mined = found.join(named, ["anchor", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        result = mined if result is None else result.union(mined)
    return result
