"""Hard negatives: vectors of other labels that come near an anchor, but not too near.

Vectors lie in an R-tree packed by sort-tile-recursive: sorted by one component
and cut into slabs, each slab by the next one, down to leaves of 64 vectors.
Spark's blocks are the upper level, and each task packs the rest. The smallest
box around a leaf gives an interval of every component, and so of the inner
product with an anchor. Leaves are read from the highest possible score down;
those outside the window of scores asked for, or strictly below the last
place so far, are never read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from coursefold.llm.vector_blocks import VECTOR_BLOCK, in_blocks, matrix, meet, pack, scaled, usable
from coursefold.session import cut_lineage

LEAF = 64
#: Leaves read from the queue at a time.
TOGETHER = 16
#: Slabs and tiles of the upper level are cut at components of so many vectors.
DRAWN = 16384


def tile_order(v: np.ndarray, leaf: int = LEAF, depths: int = 3) -> np.ndarray:
    """An order of the vectors in which every ``leaf`` of them on end are a leaf of the tree."""
    order = np.arange(len(v))

    def cut(part: np.ndarray, component: int, depths: int) -> np.ndarray:
        if not v.shape[1] or not depths or len(part) <= leaf:
            return part
        part = part[np.argsort(v[part, component % v.shape[1]], kind="stable")]
        slabs = int(np.ceil((len(part) / leaf) ** (1 / depths)))
        size = -(-len(part) // (slabs * leaf)) * leaf
        return np.concatenate([cut(part[i:i + size], component + 1, depths - 1)
                               for i in range(0, len(part), size)])

    return cut(order, 2, depths)


def upper_tiles(drawn: np.ndarray, total: int):
    """The function that gives a vector its tile of the upper level, by its first two components."""
    slabs = int(np.clip(np.ceil(np.sqrt(total / VECTOR_BLOCK)), 1, 32))
    if slabs == 1 or drawn.shape[1] < 2:
        return lambda v: np.zeros(len(v), int)
    share = np.arange(1, slabs) / slabs
    first = np.quantile(drawn[:, 0], share)
    slab = np.searchsorted(first, drawn[:, 0])
    second = np.stack([np.quantile(drawn[slab == i, 1], share) if (slab == i).any() else share
                       for i in range(slabs)])

    def tile(v: np.ndarray) -> np.ndarray:
        slab = np.searchsorted(first, v[:, 0])
        return slab * slabs + (second[slab] < v[:, 1:2]).sum(1)

    return tile


class Leaves:
    """The leaves of one block of vectors, with the box around each."""

    def __init__(self, table: pa.Table, width: int):
        v = matrix(table["v"], width)
        order = tile_order(v)
        self.v, self.ids, self.rows, self.labels = (
            v[order], *(table[c].to_numpy()[order] for c in ("id", "row", "label")))
        starts = np.arange(0, len(v), LEAF)
        self.low, self.high = np.minimum.reduceat(self.v, starts), np.maximum.reduceat(self.v, starts)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each leaf could give each query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, query: np.ndarray, allowed: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
             least: np.ndarray, most: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``least`` to ``most``, places and scores of the ``k`` best rows in it."""
        found = [(np.empty(0, int), np.empty(0)) for _ in least]
        floor = least.copy()
        queue = np.argsort(-highest, kind="stable")
        for at in range(0, len(queue), TOGETHER):
            leaves = queue[at:at + TOGETHER]
            if highest[leaves[0]] < floor.min():
                break
            wanted = ((highest[leaves, None] >= floor) & (lowest[leaves, None] <= most)).any(1)
            rows = (leaves[wanted, None] * LEAF + np.arange(LEAF)).ravel()
            rows = rows[rows < len(self.v)]
            rows = rows[allowed[rows]]
            scores = self.v[rows] @ query
            for i in range(len(least)):
                inside = (scores >= floor[i]) & (scores <= most[i])
                if inside.any():
                    places, own = (np.concatenate(x) for x in zip(found[i], (rows[inside], scores[inside])))
                    order = np.lexsort((self.ids[places], -own))[:k]
                    found[i] = places[order], own[order]
                    if len(order) == k:
                        floor[i] = own[order[-1]]
        return found


def _search(width: int, k: int, same_label: bool):
    """Compare a block of vectors with a block of anchors, which may have windows of scores."""
    def run(vectors: pa.Table, anchors: pa.Table):
        leaves = Leaves(vectors, width)
        queries = matrix(anchors["v"], width)
        lowest, highest = leaves.bounds(queries)
        out = []
        for i, (row, label, windows) in enumerate(zip(*(anchors[c].to_pylist() for c in ("row", "label", "windows")))):
            allowed = (leaves.labels == label) & (leaves.rows != row) if same_label else leaves.labels != label
            least, most = (np.array([w[c] for w in windows], float) for c in ("least", "most"))
            for w, (places, scores) in zip(windows, leaves.best(
                    queries[i], allowed, lowest[i], highest[i], least, most, k)):
                n = len(places)
                out.append((np.full(n, row), np.full(n, w["positive"]), leaves.rows[places],
                            leaves.ids[places], scores.astype(np.int64)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                             ["anchor", "positive", "row", "id", "score"])

    return run, "anchor long, positive long, row long, id long, score long"


def mine(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
         label: str = "label", scale: float = 256.0, positives: int = 5, negatives: int = 10,
         least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives of a fitting score.

    Scores are inner products of ``floor(scale * component)``; ties go to smaller
    ids. An anchor's positives are the ``positives`` best other rows of its label.
    Negatives have another label and score ``least_percent`` to ``most_percent`` of
    the positive, both included, so a positive below 0 has none.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``. Rows without id or label take no part, nor do
    vectors that are null or hold a null or non-finite component. Short vectors end
    in zeros. Rows that share an id are rows of their own. Other columns are ignored.
    """
    rows = cut_lineage(vectors.filter(usable(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"), F.col(vector).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = width or 0
    drawn = scaled(rows.orderBy(F.xxhash64("row")).limit(DRAWN).select("v").toArrow()["v"].combine_chunks(), width, scale)
    placed, count = in_blocks(rows, upper_tiles(drawn, total), width, scale)
    blocks = cut_lineage(pack(placed.drop("asks"), "block"))
    anchors = placed.filter("asks").select("row", "id", "label", "v")

    def ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    every = F.array(F.struct(F.lit(0).cast("long").alias("positive"), F.lit(float("-inf")).alias("least"),
                             F.lit(float("inf")).alias("most")))
    near = cut_lineage(ranked(meet(blocks, count, anchors.withColumn("windows", every),
                                   *_search(width, positives, True)), ["anchor"], positives))
    score = F.col("score")
    windows = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct(
        F.col("row").alias("positive"), F.ceil(score * least_percent / 100).cast("double").alias("least"),
        F.floor(score * most_percent / 100).cast("double").alias("most"))).alias("windows"))
    far = ranked(meet(blocks, count, anchors.join(windows, "row"), *_search(width, negatives, False)),
                 ["anchor", "positive"], negatives)
    near = near.select("anchor", F.col("row").alias("positive"), F.col("id").alias("positive_id"),
                       F.col("score").alias("positive_score"))
    return (far.join(near, ["anchor", "positive"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
