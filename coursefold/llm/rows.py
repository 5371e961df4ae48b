"""Row-wise steps over a text column, in Arrow batches inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import coursefold
from coursefold.session import ship_package

PART_BYTES = 2 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, limit: int):
    """Jobs that run inside the block send about ``limit`` bytes at a time to Python.

    Spark builds a batch of rows in memory of its own, beside the heap, and
    keeps it while Python works on it. The session's setting is put back.
    """
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, limit)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def parts(batch: pa.RecordBatch, text: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(total):
        done = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def map_rows(docs: DataFrame, text: str, make: Callable[[pa.RecordBatch], pa.RecordBatch],
             schema: StructType | str, limit: int = PART_BYTES) -> DataFrame:
    """Replace the rows by those that ``make`` builds from each run of rows.

    A run holds about ``limit`` bytes of text, and one row at least.
    """
    ship_package(docs.sparkSession, coursefold)

    def run(batches):
        for batch in batches:
            for part in parts(batch, text, limit):
                yield make(part)

    return docs.mapInArrow(run, schema)


def add_columns(docs: DataFrame, text: str, compute: Callable[[pa.Array], dict],
                fields: str) -> DataFrame:
    """Append columns computed from the texts; one of the same name is replaced.

    ``compute`` gets an array of texts, nulls included, and returns an array
    for each name in ``fields``, which is a DDL string.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in docs.columns if c.lower() not in {f.name.lower() for f in new}]
    schema = StructType([docs.schema[c] for c in kept] + list(new))
    types = [f.type for f in to_arrow_schema(new)]

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        made = compute(part.column(text))
        return pa.RecordBatch.from_arrays(
            [part.column(c) for c in kept]
            + [pa.array(made[f.name], t) for f, t in zip(new, types)], kept + new.names)

    return map_rows(docs, text, make, schema)


def keep_rows(docs: DataFrame, text: str, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Keep the rows, unchanged, for whose text ``decide`` says true."""
    return map_rows(docs, text, lambda part: part.filter(pa.array(decide(part.column(text)))),
                    docs.schema)
