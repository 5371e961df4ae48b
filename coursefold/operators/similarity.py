"""Same-block cosine similarity self-join of sparse unit vectors.

The naive plan -- join item rows on ``(category, bucket)`` and sum the
products -- emits ``n_b^2`` rows for every common bucket of a category and
blows up on the hot category. Instead each block (a category, or an LSH
bucket) is cut into hash tiles of at most about ``tile_size`` items. Every
tile pair of a block is one group: Spark shuffles each item to the
``n_tiles`` groups its tile takes part in, and one task compares the two
tiles with NumPy, some thousand items at a time, and hands over the pairs
above the threshold as it finds them. A tile is only its sparse vectors, so
it can be large: items are then sent to few groups, while the memory of a
task stays bounded, whatever the size of the block.

With ``k`` set, each group also drops every pair that is not among the
top ``k`` (ties kept) of its item *within the group*. A pair of global rank
``r <= k`` has local rank ``<= r`` in any subset of pairs, so it always
survives, and so does every pair above it; ranks computed afterwards on the
surviving pairs are therefore the true ranks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from coursefold.session import ship_package

DEFAULT_THRESHOLD = 0.395   # cosine of Euclidean distance 1.1 between unit vectors
DEFAULT_TILE = 65536        # some 100 MB of vectors for two tiles
SCORE_DECIMALS = 9
DEFAULT_LSH_SEED = 20240101

STEP = 2048      # items of either side that are multiplied at once
SLACK = 1e-4     # more than single precision can be off in a product of unit vectors


def _dense(idx_col, w_col, column: np.ndarray) -> np.ndarray:
    """The vectors as rows; ``column`` has the place of each bucket, or -1 to leave it out."""
    m = np.zeros((len(idx_col), column.max(initial=-1) + 1))
    if len(idx_col):
        rows = np.repeat(np.arange(len(idx_col)), [len(a) for a in idx_col])
        cols = column[np.concatenate([np.asarray(a, dtype=np.int64) for a in idx_col])]
        vals = np.concatenate([np.asarray(a, dtype=np.float64) for a in w_col])
        m[rows[cols >= 0], cols[cols >= 0]] = vals[cols >= 0]
    return m


def _shared_columns(left: pd.DataFrame, right: pd.DataFrame, dim: int) -> np.ndarray:
    """Numbers the buckets that occur on both sides; the others add nothing to a product."""
    used = np.zeros((2, dim), dtype=bool)
    for side, items in enumerate((left, right)):
        for idx in items["idx"]:
            used[side, np.asarray(idx, dtype=np.int64)] = True
    both = used.all(axis=0)
    return np.where(both, np.cumsum(both) - 1, -1)


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of every row, or minus infinity where there are fewer."""
    n = scores.shape[1]
    return np.partition(scores, n - k, axis=1)[:, n - k] if n >= k else np.full(len(scores), -np.inf)


def _exact_scores(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", left[a[i:i + STEP]], right[b[i:i + STEP]])
             for i in range(0, len(a), STEP)]
    return np.round(np.concatenate(parts), SCORE_DECIMALS) if parts else np.zeros(0)


def _linked(items: pd.DataFrame, n_left: int, threshold: float, k: int | None, dim: int,
            inclusive: bool = False, first_shared: tuple[str, str] | None = None):
    """Linked items of one tile pair: arrays ``(a, b, score)`` of places in ``items``, each pair once.

    The first ``n_left`` items are compared with the others, or all with each
    other if there are no others. Single precision finds the candidates, whose
    scores are then computed in double precision. With ``k``, pairs are left
    out that are in the top ``k`` of neither item.
    """
    n, alone = len(items), n_left == len(items)
    first_right = 0 if alone else n_left
    column = _shared_columns(items[:n_left], items[first_right:], dim)
    if column.max(initial=-1) < 0:
        return
    kth = np.full(n, -np.inf)            # so far, and so a lower bound for the whole
    idx, w = items["idx"].to_numpy(), items["w"].to_numpy()
    table = int(items[first_shared[1]].iloc[0]) if first_shared else 0
    codes = np.stack(items[first_shared[0]].to_numpy())[:, :table] if table else None
    for i in range(0, n_left, STEP):
        rows = slice(i, min(i + STEP, n_left))
        left = _dense(idx[rows], w[rows], column)
        for j in range(i if alone else first_right, n, STEP):
            cols = slice(j, min(j + STEP, n))
            right = left if i == j else _dense(idx[cols], w[cols], column)
            scores = left.astype(np.float32) @ right.astype(np.float32).T
            if table:
                # a pair is handed over only by the first hash table in which both items
                # share a bucket, so no pair leaves two groups
                scores[(codes[rows, None, :] == codes[None, cols, :]).any(axis=2)] = -np.inf
            if i == j:
                np.fill_diagonal(scores, -np.inf)      # never pair an item with itself
            near = scores >= threshold - SLACK
            if k is not None:
                kth[rows] = np.maximum(kth[rows], _kth_best(scores, k))
                kth[cols] = np.maximum(kth[cols], _kth_best(np.ascontiguousarray(scores.T), k))
                near &= (scores >= kth[rows, None] - SLACK) | (scores >= kth[None, cols] - SLACK)
            a, b = np.nonzero(np.triu(near) if i == j else near)
            exact = _exact_scores(a, b, left, right)
            keep = exact >= threshold if inclusive else exact > threshold
            yield a[keep] + i, b[keep] + j, exact[keep]


def rank_pairs(a: np.ndarray, b: np.ndarray, score: np.ndarray, copies: np.ndarray, k: int):
    """The pairs among the top ``k`` of their ``a``, ties kept, with their rank, by ``a``.

    ``copies`` says how many items each place stands for: all copies of a neighbour count, and where
    an item is paired with itself its other copies.
    """
    order = np.lexsort((-score, a))
    a, b, score = a[order], b[order], score[order]
    others = copies[b] - (a == b)
    before = np.cumsum(others) - others
    new = np.diff(a, prepend=-1) != 0
    lower = new | (np.diff(score, prepend=np.inf) != 0)
    rank = 1 + before[lower][np.cumsum(lower) - 1] - before[new][np.cumsum(new) - 1]
    return tuple(x[rank <= k] for x in (a, b, score, rank))


def _sides(batches) -> tuple[pd.DataFrame, int]:
    """All items of a tile pair, those of the left tile first, and how many these are."""
    items = pd.concat(list(batches), ignore_index=True)
    items = items.sort_values("_role", kind="stable", ignore_index=True)
    return items, int((items["_role"] < 2).sum())


def _unit_vector(idx, counts, weights: np.ndarray) -> np.ndarray:
    weighted = np.asarray(counts, dtype=np.float64) * weights[np.asarray(idx, dtype=np.int64)]
    length = np.sqrt(weighted @ weighted)
    return weighted / length if length else weighted


def _pair_kernel(threshold: float, k: int | None, dim: int, carry: tuple[str, ...],
                 inclusive: bool, first_shared: tuple[str, str] | None, weights: np.ndarray | None):
    if threshold <= 0:
        raise ValueError("the similarity threshold must be positive")

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, n_left = _sides(batches)
        if items["_ti"].iloc[0] != items["_tj"].iloc[0] and n_left in (0, len(items)):
            return
        if weights is not None:
            items["w"] = [_unit_vector(i, n, weights) for i, n in zip(items["idx"], items["w"])]
        ids = items["_id"].to_numpy()

        def frame(a, b, score):
            return pd.DataFrame({"_id": ids[a], "similar_id": ids[b], "score": score}
                                | {f"similar_{c}": items[c].to_numpy()[b] for c in carry})

        found = _linked(items, n_left, threshold, k, dim, inclusive, first_shared)
        both_ways = ((np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([s, s]))
                     for a, b, s in found if len(a))
        if k is None:
            for pairs in both_ways:
                yield frame(*pairs)
        elif parts := list(both_ways):
            copies = items["copies"].to_numpy() if "copies" in carry else np.ones(len(items), dtype=np.int64)
            yield frame(*rank_pairs(*(np.concatenate(p) for p in zip(*parts)), copies, k)[:3])

    return kernel


def tile_pairs(vectors: DataFrame, block_cols, tile_size: int = DEFAULT_TILE) -> DataFrame:
    """Each item once for every tile pair ``(_ti, _tj)`` of its block that its tile is part of.

    ``_role`` is 1 for items of the first tile, 2 for those of the second and
    0 where a tile meets itself. Rows with a null block value take no part.
    """
    block_cols = list(block_cols)
    usable = vectors.dropna(subset=block_cols)
    sizes = usable.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (usable.join(sizes, block_cols)
            .withColumn("_tiles", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(tile_size))))
            .withColumn("_tile", F.pmod(F.xxhash64("_id"), F.col("_tiles")))
            .withColumn("_u", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1)))
            .select(*vectors.columns,
                    F.least("_tile", "_u").alias("_ti"), F.greatest("_tile", "_u").alias("_tj"),
                    F.when(F.col("_tile") == F.col("_u"), 0)
                     .when(F.col("_tile") < F.col("_u"), 1).otherwise(2).alias("_role")))


def blocked_pairs(vectors: DataFrame, block_cols, threshold: float = DEFAULT_THRESHOLD,
                  k: int | None = None, tile_size: int = DEFAULT_TILE, dim: int = 1024,
                  carry=(), inclusive: bool = False,
                  first_shared: tuple[str, str] | None = None, weights=None) -> DataFrame:
    """All ordered pairs ``(a, b)``, ``a != b``, of one block whose dot product,
    rounded to 9 decimals, exceeds ``threshold`` (or reaches it, ``inclusive``).

    ``vectors`` holds ``_id``, the block columns, ``idx`` (array<int>) and ``w``
    (array<double>) of unit vectors, and the ``carry`` columns, which are
    returned for the neighbour ``b`` as ``similar_<name>``. Rows with a null
    block value take no part. With ``k``, an item counts as often as ``copies`` says, if that is carried.

    With ``weights``, one for each bucket, ``w`` holds counts, which are weighted
    and scaled to unit length where they are compared. Small counts take far
    less room in a shuffle than the weights of each item.

    ``first_shared = (codes, table)`` is for blocks that are hash buckets of
    several tables: ``codes`` holds each item's bucket in every table and
    ``table`` is the block's table index; a pair is then emitted only from
    the first table in which the two items share a bucket, so no pair comes
    out twice and no deduplication shuffle is needed.
    """
    ship_package(vectors.sparkSession, sys.modules[__name__])
    block_cols, carry = list(block_cols), tuple(carry)
    needed = dict.fromkeys([*block_cols, "_id", "idx", "w", *carry, *(first_shared or ())])
    types = dict(vectors.dtypes)
    schema = f"_id {types['_id']}, similar_id {types['_id']}, score double" + "".join(
        f", similar_{c} {types[c]}" for c in carry)
    return (tile_pairs(vectors.select(*needed), block_cols, tile_size)
            .groupBy(*block_cols, "_ti", "_tj")
            .applyInPandas(_pair_kernel(threshold, k, dim, carry, inclusive, first_shared,
                                        None if weights is None else np.asarray(weights)), schema))


def lsh_codes(vectors: DataFrame, bucket_length: float = 1.0, num_tables: int = 3,
              seed: int = DEFAULT_LSH_SEED, features: str = "features") -> DataFrame:
    """The rows with ``bucket_codes``, the random-projection bucket of each in every hash table.

    ``bucket = floor(x . r_t / bucket_length)`` for the seeded random unit
    direction ``r_t`` of table ``t``. Always seeded, so reruns agree.
    """
    model = BucketedRandomProjectionLSH(inputCol=features, outputCol="_hashes",
                                        bucketLength=bucket_length, numHashTables=num_tables,
                                        seed=seed).fit(vectors)
    codes = F.transform("_hashes", lambda h: vector_to_array(h)[0].cast("long"))
    return model.transform(vectors).withColumn("bucket_codes", codes).drop("_hashes")


def lsh_buckets(coded: DataFrame) -> DataFrame:
    """One row per item and hash table, with its ``bucket`` there, of rows with ``bucket_codes``."""
    return coded.select("*", F.posexplode("bucket_codes").alias("hash_table", "bucket"))


def _join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` with ``b``; a group's label is its smallest member."""
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]
    return label


def _forest_kernel(threshold: float, dim: int):
    """Per tile pair: a star per connected group of items linked by score >= threshold."""

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, n_left = _sides(batches)
        if items["_ti"].iloc[0] != items["_tj"].iloc[0] and n_left in (0, len(items)):
            return
        order = np.argsort(items["_id"].to_numpy(), kind="stable")
        place = np.empty(len(items), dtype=np.int64)
        place[order] = np.arange(len(items))
        label = np.arange(len(items))
        for a, b, _ in _linked(items, n_left, threshold, None, dim, inclusive=True):
            label = _join_groups(label, place[a], place[b])
        ids, keep = items["_id"].to_numpy()[order], label != np.arange(len(items))
        yield pd.DataFrame({"_id": ids[keep], "root_id": ids[label[keep]]})

    return kernel


def similarity_forest(vectors: DataFrame, block_cols, threshold: float,
                      tile_size: int = DEFAULT_TILE, dim: int = 1024) -> DataFrame:
    """Edges ``(_id, root_id)`` whose connected components equal those of all
    same-block pairs scoring at least ``threshold``.

    Each tile pair keeps only a star per local component (rooted at its
    smallest id) instead of every edge, so a block of ``n`` near copies gives
    ``O(n)`` edges per tile pair rather than ``n^2``; the union of spanning
    forests of edge subsets connects exactly what the subsets connect.
    """
    ship_package(vectors.sparkSession, sys.modules[__name__])
    block_cols = list(block_cols)
    kind = dict(vectors.dtypes)["_id"]
    return (tile_pairs(vectors.select(*block_cols, "_id", "idx", "w"), block_cols, tile_size)
            .groupBy(*block_cols, "_ti", "_tj")
            .applyInPandas(_forest_kernel(threshold, dim), f"_id {kind}, root_id {kind}"))
