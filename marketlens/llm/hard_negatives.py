"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors of integers are packed into R-trees. Sort-tile-recursive packing cuts rows into
tiles along one coordinate after the other, each leaf with the box around its vectors. From
a box follow the largest and the smallest inner product that anything in it can have with an
anchor. Leaves are searched in falling order of the largest; those outside the wanted range
of scores, or strictly below the last result found so far, are left out. Results are exact.

Each tree holds a few thousand rows, whatever the size of their label, and one task searches
one tree for one block of anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.integers import exact_product, finite, to_integers
from marketlens.session import cut_lineage

SCALE = 256
LEAF_ROWS = 256
TREE_ROWS = 8_192
BLOCK_ANCHORS = 4_096
NOTHING = np.iinfo(np.int64).min
LEAVES = "tree int, width int, label long, ids binary, numbers binary"
FOUND = "anchor_id long, positive_rank int, vec_id long, score long"


def tiles(points: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Sort-tile-recursive packing: ``rows`` in leaves of neighbours."""
    leaves = math.ceil(len(rows) / LEAF_ROWS)
    if leaves <= 1:
        yield rows
        return
    axes = points.shape[1]
    slabs = math.ceil(leaves ** (1 / max(axes - axis, 1)) - 1e-9)
    size = math.ceil(leaves / slabs) * LEAF_ROWS
    ordered = rows[np.argsort(points[rows, axis % axes], kind="stable")]
    for begin in range(0, len(ordered), size):
        yield from tiles(points, ordered[begin : begin + size], axis + 1)


def pack_leaves(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """(width, label, vec_id, vector), sorted, to the leaves of this task's tree; copies of a row count once."""
    tree = TaskContext.get().partitionId()

    def leaves(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        width, label = held[0]["width"][0].as_py(), held[0]["label"][0].as_py()
        ids = np.concatenate([batch["vec_id"].to_numpy() for batch in held])
        points = np.concatenate([to_integers(batch["vector"], scale) for batch in held])
        new = np.append(True, (np.diff(ids) != 0) | (np.diff(points, axis=0) != 0).any(1))
        ids, points = ids[new], points[new]
        found = [(ids[rows].tobytes(), points[rows].astype(np.int32).tobytes()) for rows in tiles(points, np.arange(len(ids)))]
        columns = [pa.array([x] * len(found), kind) for x, kind in ((tree, pa.int32()), (width, pa.int32()), (label, pa.int64()))]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(x, pa.binary()) for x in zip(*found, strict=True))], ["tree", "width", "label", "ids", "numbers"])

    def runs() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack([batch["width"].to_numpy(), batch["label"].to_numpy()])
            edges = np.flatnonzero(np.append(True, (np.diff(keys, axis=0) != 0).any(1))[: len(keys)])
            for begin, end in zip(edges, np.append(edges[1:], len(keys)), strict=True):
                yield tuple(keys[begin]), batch.slice(begin, end - begin)

    for _, group in groupby(runs(), lambda run: run[0]):
        held, rows = [], 0
        for _, part in group:
            held.append(part)
            rows += part.num_rows
            if rows >= TREE_ROWS:
                yield leaves(held)
                held, rows = [], 0
        if held:
            yield leaves(held)


class BestFirst:
    """The best rows found so far for several searches of each anchor, each in its own range of scores."""

    def __init__(self, ids: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.ids, self.anchors, self.low, self.high = ids, anchors, low, high
        self.score = np.full((*low.shape, k), NOTHING)
        self.found = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def search(self, leaves: list[tuple[np.ndarray, np.ndarray]], allowed: np.ndarray) -> None:
        """Search ``leaves`` (ids, vectors), of which each anchor is ``allowed`` to see some."""
        box = np.array([np.append(points.max(0), points.min(0)) for _, points in leaves])
        signs = np.column_stack([np.maximum(self.anchors, 0), np.minimum(self.anchors, 0)])
        most = np.where(allowed, exact_product(signs, box), NOTHING)
        least = exact_product(signs, np.roll(box, self.anchors.shape[1], axis=1))
        queue = np.argsort(-most, axis=1, kind="stable")
        every = np.arange(len(queue))
        for leaf in queue.T:
            top = most[every, leaf][:, None]
            promising = (top > NOTHING) & (top >= np.maximum(self.low, self.score[:, :, -1])) & (least[every, leaf][:, None] <= self.high)
            rows = np.flatnonzero(promising.any(1))
            for number in np.unique(leaf[rows]):
                self._visit(rows[leaf[rows] == number], *leaves[number])

    def _visit(self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        score = exact_product(self.anchors[rows], points)
        floor = np.maximum(self.low[rows], self.score[rows, :, -1])[:, :, None]
        hit = (score[:, None] >= floor) & (score[:, None] <= self.high[rows][:, :, None]) & (ids != self.ids[rows, None])[:, None]
        row, search, at = np.nonzero(hit)
        if not len(row):
            return
        # the k best of each search so far and its hits, in order
        k, searches = self.score.shape[2], self.low.shape[1]
        key = rows[row] * searches + search
        touched = np.unique(key)
        flat_score, flat_found = self.score.reshape(-1, k), self.found.reshape(-1, k)
        key = np.append(key, np.repeat(touched, k))
        value, found = np.append(score[row, at], flat_score[touched]), np.append(ids[at], flat_found[touched])
        order = np.lexsort((found, -np.maximum(value, NOTHING + 1), key))
        key, value, found = key[order], value[order], found[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        best = place < k
        flat_score[key[best], place[best]], flat_found[key[best], place[best]] = value[best], found[best]


def search_tree(leaves: pa.Table, wanted: pa.Table, k: int, same_label: bool, window: tuple[int, int], scale: int) -> pa.Table:
    """The best ``k`` rows of one tree for each anchor of a block, or for each of its positives."""
    columns = [np.empty(0, np.int64)] * 4
    if leaves.num_rows and wanted.num_rows:
        ids, label = wanted["vec_id"].to_numpy(), wanted["label"].to_numpy()
        anchors = to_integers(wanted["vector"].combine_chunks(), scale)
        if same_label:
            low, high = np.full((len(ids), 1), NOTHING + 1), np.full((len(ids), 1), np.iinfo(np.int64).max)
        else:
            near = wanted["scores"].to_pylist()
            real = np.array([[i < len(x) for i in range(max(map(len, near)))] for x in near])
            positive = np.zeros(real.shape, np.int64)
            positive[real] = np.concatenate(near)
            low, high = -(-positive * window[0] // 100), positive * window[1] // 100
            high[~real] = NOTHING  # no such positive
        tree = [(np.frombuffer(i, np.int64), np.frombuffer(x, np.int32).reshape(-1, anchors.shape[1]).astype(np.int64)) for i, x in zip(leaves["ids"].to_pylist(), leaves["numbers"].to_pylist(), strict=True)]
        best = BestFirst(ids, anchors, low, high, k)
        best.search(tree, (label[:, None] == leaves["label"].to_numpy()) == same_label)
        row, search, place = np.nonzero(best.score > NOTHING)
        columns = [ids[row], search + 1, best.found[row, search, place], best.score[row, search, place]]
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["anchor_id", "positive_rank", "vec_id", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = SCALE) -> DataFrame:
    """Hard negatives of ``anchors`` among ``vectors`` (both vec_id, embedding, label).

    Scores are inner products of floor(scale * x). An anchor's positives are its
    ``positives`` best other rows of its label. For each of them come the ``negatives`` best
    rows of other labels whose score lies within ``window``, in hundredths of the
    positive's. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score.

    Rows without an id, a label or a vector, and vectors with nulls, NaN or infinities take
    no part; vectors of other lengths than the anchor's aren't compared with it. Copies of a
    row count once. Of different anchor rows that share an id, the one with the smallest
    label and vector counts.
    """
    def clean(rows: DataFrame) -> DataFrame:
        found = rows.select(F.size("embedding").alias("width"), F.col("label").cast("long").alias("label"), F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        return found.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")) & (F.col("width") > 0))

    rows = clean(vectors)
    order = ["width", "label", F.col("vector")[0], "vec_id", "vector"]
    packed = rows.repartitionByRange(max(1, math.ceil(rows.count() / TREE_ROWS)), *order[:4]).sortWithinPartitions("width", "label", "vec_id", "vector")
    leaves = cut_lineage(packed.mapInArrow(lambda batches: pack_leaves(batches, scale), LEAVES))

    chosen = clean(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "width", "vector")).alias("row")).select("vec_id", "row.*")
    blocks = max(1, math.ceil(chosen.count() / BLOCK_ANCHORS))
    chosen = chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    in_blocks = leaves.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["width", "tree", "block"]

    def best(wanted: DataFrame, k: int, same_label: bool) -> DataFrame:
        search = lambda tree, block: search_tree(tree, block, k, same_label, window, scale)
        found = in_blocks.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(search, FOUND)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    # positives are only looked for in trees that hold the anchor's label
    of_label = leaves.groupBy("width", "label").agg(F.collect_set("tree").alias("trees"))
    near = best(chosen.join(of_label, ["width", "label"]).withColumn("tree", F.explode("trees")).drop("trees"), positives, True)
    near = cut_lineage(near.select("anchor_id", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_rank", "positive_score"))).alias("near"))
    wanted = chosen.join(scores, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "width", "vector", "block", F.col("near.positive_score").alias("scores"))
    trees = leaves.groupBy("width").agg(F.collect_set("tree").alias("trees"))
    far = best(wanted.join(trees, "width").withColumn("tree", F.explode("trees")).drop("trees"), negatives, False)
    return far.join(near, ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
