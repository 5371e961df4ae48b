"""Vectors as integer matrices, in blocks that keep near vectors together.

Searches compare every block of queries with every block of vectors. Vectors
are shuffled once into their block; the queries, which are fewer, are sent to
each of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

import coursefold
from coursefold.session import cut_lineage, ship_package

#: Vectors in a block of candidates and of queries, at most about.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def scaled(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """``floor(scale * component)`` as a matrix; vectors shorter than ``width`` end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(
        scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def as_lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), width)


def pack(rows: DataFrame, by: str, prepare: Callable[[pa.Table], pa.Table] = lambda t: t) -> DataFrame:
    """``(by, rows)``: the rows of each group as one value, an Arrow table."""
    def run(table: pa.Table) -> pa.Table:
        sink, key = pa.BufferOutputStream(), table[by][:1]
        table = prepare(table.drop_columns([by]))
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        return pa.table({by: key, "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return rows.groupBy(by).applyInArrow(run, f"{by} long, rows binary")


def unpack(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def in_blocks(rows: DataFrame, cell_of: Callable[[np.ndarray], np.ndarray], width: int,
              scale: float) -> tuple[DataFrame, int]:
    """Scale the vectors ``v`` and number the rows' blocks: ``(rows with block, blocks)``.

    ``cell_of`` gives each row of a matrix one of a fixed number of cells. A cell
    with too many vectors, such as copies of one, is dealt over several blocks.
    """
    ship_package(rows.sparkSession, coursefold)
    others = [c for c in rows.columns if c != "v"]

    def place(batches):
        for batch in batches:
            v = scaled(batch.column("v"), width, scale)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), as_lists(v), pa.array(cell_of(v).astype(np.int32))],
                [*others, "v", "cell"])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    placed = cut_lineage(rows.mapInArrow(place, f"{schema}, v array<double>, cell int"))
    first, chunks, total = {}, {}, 0
    for cell, n in placed.groupBy("cell").count().collect():
        first[cell], chunks[cell] = total, -(-n // VECTOR_BLOCK)
        total += chunks[cell]
    of_cell = lambda table: F.create_map(*(F.lit(x) for item in table.items() for x in item))[F.col("cell")]
    block = of_cell(first) + F.pmod(F.xxhash64("row"), of_cell(chunks)) if total else F.lit(0)
    return placed.withColumn("block", block.cast("long")).drop("cell"), total


def meet(blocks: DataFrame, count: int, queries: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """The rows that ``compare(vectors, queries)`` yields for every block of each.

    ``blocks`` is what ``pack`` gave for ``count`` blocks of vectors. One partition
    holds one block or a few, and meets the queries one block after the other.
    """
    parts = -(-queries.count() // QUERY_BLOCK) or 1
    asked = pack(queries.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts))), "part").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(count, 1) - 1).cast("long"))).alias("block"),
        F.col("rows").alias("queries"))
    pairs = blocks.repartition(max(count, 1), "block").join(asked.repartition(max(count, 1), "block"), "block")

    def run(batches):
        for batch in batches:
            for vectors, queries in zip(batch.column("rows"), batch.column("queries")):
                yield from compare(unpack(vectors.as_buffer()), unpack(queries.as_buffer()))

    return pairs.select("rows", "queries").mapInArrow(run, schema)
