"""Exact search for the vectors of highest inner product, with pivots to skip candidates.

Every vector keeps its distances to the same pivots. By the triangle
inequality the largest difference between a query's and a candidate's
distances bounds how near they can be, and so how high they can score.
Vectors lie in blocks by their nearest pivot. A query is first compared with its
own block; the ``k``-th score found there goes along to the other blocks, where
candidates are scored in order of their bound until no other can reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from coursefold.llm.vector_blocks import as_lists, in_blocks, matrix, meet, pack, scaled, unpack, usable
from coursefold.session import cut_lineage

PIVOTS = 32
#: Queries that share an order of candidates, and candidates scored at a time.
QUERIES_TOGETHER, CANDIDATES_TOGETHER = 64, 512


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def highest_scores(squares, to_pivots, query_squares, query_to_pivots) -> np.ndarray:
    """The highest inner product that each query can have with each candidate."""
    gap = np.zeros((len(query_squares), len(squares)), np.float32)
    for own, others in zip(query_to_pivots.T.astype(np.float32), to_pivots.T.astype(np.float32)):
        np.maximum(gap, np.abs(own[:, None] - others), out=gap)
    both = query_squares[:, None] + squares
    return (both * 1.00001 - gap.astype(float) ** 2) / 2 + 1e-3  # a little more, for rounding


def best_matches(v, ids, rows, to_pivots, queries, query_rows, query_to_pivots, floor, k: int):
    """``(query, candidate, score)`` as places: the ``k`` best of each query that reach its ``floor``.

    Ties go to smaller ids. A row is no candidate for itself.
    """
    squares, out = (v ** 2).sum(1), [np.empty((3, 0))]
    for at in range(0, len(queries), QUERIES_TOGETHER):
        q, least = queries[at:at + QUERIES_TOGETHER], floor[at:at + QUERIES_TOGETHER].copy()
        own = query_rows[at:at + QUERIES_TOGETHER]
        most = highest_scores(squares, to_pivots, (q ** 2).sum(1), query_to_pivots[at:at + QUERIES_TOGETHER])
        order = np.argsort(-(most - np.maximum(least, -1e300)[:, None]).max(0))
        found = []
        for i in range(0, len(order), CANDIDATES_TOGETHER):
            now = order[i:i + CANDIDATES_TOGETHER]
            if (most[:, order[i:]].max(1) < least).all():
                break
            scores = q @ v[now].T
            scores[own[:, None] == rows[now]] = -np.inf
            if len(now) >= k:
                least = np.maximum(least, np.partition(scores, -k, 1)[:, -k])
            a, b = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            found.append(np.stack([a, now[b], scores[a, b]]))
        if found:
            a, b, s = np.concatenate(found, 1)
            order = np.lexsort((ids[b.astype(int)], -s, a))
            a, b, s = a[order], b[order], s[order]
            keep = np.arange(len(a)) - np.searchsorted(a, a) < k
            out.append(np.stack([a + at, b, s])[:, keep])
    a, b, s = np.concatenate(out, 1)
    return a.astype(int), b.astype(int), s.astype(np.int64)


def search(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
           vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors: exact, ties to smaller ids.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``, where the score is
    the inner product of ``floor(scale * component)``. Vectors that are null or
    hold a null or non-finite component take no part, nor do those without an
    id. Rows that share an id are rows of their own. A short vector is filled
    up with zeros. Other columns are ignored.
    """
    rows = cut_lineage(vectors.filter(usable(vector) & F.col(key).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
        F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    drawn = rows.orderBy(F.xxhash64("row")).limit(PIVOTS).select("v").toArrow()["v"]
    pivots = scaled(drawn.combine_chunks(), width, scale)
    placed, count = in_blocks(rows, lambda v: distances(v, pivots).argmin(1), width, scale)

    def measure(table: pa.Table) -> pa.Table:
        return table.append_column("to", as_lists(distances(matrix(table["v"], width), pivots)))

    blocks = cut_lineage(pack(placed.withColumn("home", F.col("block")), "block", measure))
    schema = "query long, row long, id long, score long"

    def matches(table: pa.Table, asked: pa.Table, floor: np.ndarray) -> pa.RecordBatch:
        """The best matches in a block of vectors for a table of queries."""
        ids, own = table["id"].to_numpy(), table["row"].to_numpy()
        q, asking = matrix(asked["v"], width), asked["row"].to_numpy()
        a, b, scores = best_matches(matrix(table["v"], width), ids, own, matrix(table["to"], len(pivots)),
                                    q, asking, distances(q, pivots), floor, k)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (asking[a], own[b], ids[b], scores)], ["query", "row", "id", "score"])

    def at_home(batches):
        for batch in batches:
            for rows in batch.column("rows"):
                table = unpack(rows.as_buffer())
                asked = table.filter(table["asks"])
                yield matches(table, asked, np.full(len(asked), -np.inf))

    def elsewhere(table: pa.Table, asked: pa.Table):
        asked = asked.filter(pa.array(asked["home"].to_numpy() != table["home"][0].as_py()))
        yield matches(table, asked, asked["floor"].to_numpy())

    near = cut_lineage(blocks.mapInArrow(at_home, schema))
    floors = near.groupBy(F.col("query").alias("row")).agg(
        F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    queries = (placed.filter("asks").select("row", "v", F.col("block").alias("home"))
               .join(floors, "row", "left").fillna(float("-inf"), "floor"))
    found = near.unionByName(meet(blocks, count, queries, elsewhere, schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(rows.select(F.col("row").alias("query"), F.col("id").alias("query_id")), "query")
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
