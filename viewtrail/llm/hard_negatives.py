"""Hard negatives for contrastive training, found with packed R-trees.

An anchor's positives are its nearest vectors of the same label by inner
product. A hard negative has another label and scores almost as high: within a
window given as shares of the positive's score.

The vectors are tiled as in a sort-tile-recursive (STR) packing: slabs along
one coordinate, each cut along the next. Every tile packs its vectors further,
by label and the other coordinates, into an R-tree of minimum bounding boxes.
A box bounds the inner products of an anchor with all it holds, coordinate by
coordinate. A best-first queue opens the most promising box next and leaves out
those outside the score window or strictly below the k-th result so far.

All anchors meet all tiles, in blocks of bounded size on both sides; a tile with
many equal vectors is split into several. Each block returns its best few rows,
and the final ranking merges them.

Defined cases: rows with a null id, a null label, or a vector that is null, empty,
of another length than most or has a null or non-finite component take no part;
ties go to the smaller vec_id; rows that repeat an id are vectors of their own,
but none counts for an anchor of its id. A score beyond 64 bits raises an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.products import inner_products
from viewtrail.llm.tables import cut

#: Vectors of a tile, anchors that meet it at once, vectors of a leaf and boxes of a node.
TILE_ROWS, ANCHOR_ROWS, LEAF_ROWS, FANOUT = 20_000, 5_000, 256, 8


def packed(points: np.ndarray, rows: np.ndarray, axis: int) -> Iterator[np.ndarray]:
    """Leaves of an STR packing: slabs along ``axis``, each packed along the
    next coordinates."""
    if len(rows) <= LEAF_ROWS:
        yield rows
        return
    rows = rows[np.argsort(points[rows, axis % points.shape[1]], kind="stable")]
    leaves = math.ceil(len(rows) / LEAF_ROWS)
    slabs = max(2, math.ceil(leaves ** (1 / max(1, points.shape[1] - axis))))
    size = math.ceil(leaves / slabs) * LEAF_ROWS
    for at in range(0, len(rows), size):
        yield from packed(points, rows[at:at + size], axis + 1)


class PackedTree:
    """An R-tree over integer vectors; every leaf has vectors of one label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        order = np.lexsort((ids, labels))
        groups = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1) if len(ids) else []
        self.leaves = [leaf for group in groups for leaf in packed(points, group, 2)]  # tiles follow the first two
        self.labels = [int(labels[leaf[0]]) for leaf in self.leaves]
        # A level's boxes, lowest level first, and for each the number of the level below's first and last.
        low = np.array([points[leaf].min(axis=0) for leaf in self.leaves], np.float64)
        high = np.array([points[leaf].max(axis=0) for leaf in self.leaves], np.float64)
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def bounds(self, anchor: np.ndarray) -> list[tuple[list[float], list[float]]]:
        """Least and largest possible score in every box, level by level."""
        x = anchor.astype(np.float64)
        out = []
        for low, high in self.levels:
            one, other = x * low, x * high
            size = np.maximum(np.abs(one), np.abs(other)).sum(axis=1)
            slack = np.where(size < 2 ** 53, 0, size * 1e-9)  # room for rounding, where sums aren't exact
            out.append(((np.minimum(one, other).sum(axis=1) - slack).tolist(),
                        (np.maximum(one, other).sum(axis=1) + slack).tolist()))
        return out

    def search(self, bounds: list, scores: dict[int, np.ndarray], anchor: np.ndarray, anchor_id: int, wanted, k: int,
               least: float = -math.inf, most: float = math.inf) -> list[tuple[int, int]]:
        """The k best (score, id) between ``least`` and ``most`` in leaves whose
        label is ``wanted``. ``scores`` keeps what was computed for this anchor."""
        best: list[tuple[int, int]] = []  # a heap with the worst on top: score, -id
        queue: list[tuple[float, int, int]] = []

        def offer(level: int, boxes: range) -> None:
            down, up = bounds[level]
            for box in boxes:
                if up[box] >= least and down[box] <= most and (level or wanted(self.labels[box])):
                    heappush(queue, (-up[box], level, box))

        if self.leaves:
            offer(len(self.levels) - 1, range(len(bounds[-1][0])))
        while queue:
            up, level, box = heappop(queue)
            if len(best) == k and -up < best[0][0]:
                break  # strictly below the k-th, as is everything left
            if level:
                offer(level - 1, range(box * FANOUT, min((box + 1) * FANOUT, len(bounds[level - 1][0]))))
                continue
            leaf = self.leaves[box]
            own = scores.get(box)
            if own is None:
                own = scores[box] = inner_products(anchor[None], self.points[leaf])[0]
            fits = (own >= (best[0][0] if len(best) == k else least)) & (own <= most) & (own >= least)
            found = [(s, -i) for s, i in zip(own[fits].tolist(), self.ids[leaf[fits]].tolist()) if i != anchor_id]
            best = sorted([*best, *found], reverse=True)[:k][::-1]
        return [(s, -i) for s, i in reversed(best)]


def scaled_vectors(df: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``v``, each component x as floor(scale x), of rows
    that can take part."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(values) > 0) & finite)
             .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                     F.transform(values, lambda x: F.floor(x * scale)).alias("v")))
    usual = valid.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return valid.where(F.size("v") == usual.n) if usual else valid


def tiled(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vectors`` with the number of their STR tile, and how many numbers there
    are. Cuts come from approximate quantiles, which only shape the tiles."""
    slabs = math.ceil(math.sqrt(max(1, vectors.count() / TILE_ROWS)))
    if slabs == 1:
        return vectors.withColumn("tile", F.lit(0)), 1
    shares = [i / slabs for i in range(1, slabs)]
    first, second = F.col("v")[0], F.coalesce(F.get("v", F.lit(1)), F.lit(0))

    def place(value: Column, cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: c < value))

    cuts = vectors.agg(F.percentile_approx(first, shares).alias("cuts")).first().cuts
    found = vectors.withColumn("slab", place(first, F.array(*map(F.lit, cuts))))
    cuts = found.groupBy("slab").agg(F.percentile_approx(second, shares).alias("cuts"))
    return (found.join(cuts, "slab").withColumn("tile", F.col("slab") * slabs + place(second, F.col("cuts")))
            .drop("slab", "cuts")), slabs * slabs


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        least_share: float = 0.3, most_share: float = 0.9) -> DataFrame:
    """For every anchor and each of its ``positives`` nearest vectors of the
    same label, the ``negatives`` highest-scoring vectors of other labels whose
    score lies between the two shares of the positive's score.

    Both tables have vec_id, label and v (integers). Shares count in whole
    percent. Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.
    """
    def numbers(end: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), end - 1))

    low, high = round(100 * least_share), round(100 * most_share)
    tiles, n_tiles = tiled(vectors)
    tiles = cut(tiles)
    parts = cut(tiles.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts")))
    blocks = anchors.count() // ANCHOR_ROWS + 1
    data = (tiles.join(parts, "tile").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
            .withColumn("block", numbers(F.lit(blocks))).drop("parts"))

    def against_all(asked: DataFrame, answer, schema: str) -> DataFrame:
        """``answer(tree, anchor)`` for every anchor and tile, block by block."""
        def solve(left: pa.Table, right: pa.Table) -> pa.Table:
            rows = []
            if left.num_rows and right.num_rows:
                v = right.column("v").combine_chunks()
                points = v.flatten().to_numpy().reshape(len(v), -1)
                tree = PackedTree(right.column("vec_id").to_numpy(), right.column("label").to_numpy(), points)
                for anchor in left.to_pylist():
                    rows += answer(tree, anchor)
            names = [field.split()[0] for field in schema.split(", ")]
            columns = list(zip(*rows)) or [[]] * len(names)
            return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

        # Every block of anchors meets every part of every tile once.
        spread = (asked.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
                  .withColumn("tile", numbers(F.lit(n_tiles))).join(parts, "tile").withColumn("part", numbers(F.col("parts"))))
        return (spread.groupBy("tile", "part", "block").cogroup(data.groupBy("tile", "part", "block"))
                .applyInArrow(solve, schema))

    def same_label(tree: PackedTree, anchor: dict) -> list[tuple]:
        x = np.array(anchor["v"], np.int64)
        found = tree.search(tree.bounds(x), {}, x, anchor["anchor_id"], lambda label: label == anchor["label"], positives)
        return [(anchor["anchor_id"], i, s) for s, i in found]

    def other_labels(tree: PackedTree, anchor: dict) -> list[tuple]:
        x = np.array(anchor["v"], np.int64)
        bounds, scores, out = tree.bounds(x), {}, []
        for p in anchor["positives"]:
            score = p["positive_score"]
            least, most = -(-low * score // 100), high * score // 100
            if least <= most:
                found = tree.search(bounds, scores, x, anchor["anchor_id"], lambda label: label != anchor["label"],
                                    negatives, least, most)
                out += [(anchor["anchor_id"], p["positive_id"], score, i, s) for s, i in found]
        return out

    asked = anchors.select(F.col("vec_id").alias("anchor_id"), "label", "v")
    near = against_all(asked, same_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = against_all(cut(asked.join(near, "anchor_id")), other_labels,
                        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
