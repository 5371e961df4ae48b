"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursefold.session import cut_lineage


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps the left's key columns.

    The right side's keys are renamed first, so frames derived from the
    same source can be joined without ambiguous references. ``<=>`` keys are
    still equi-join keys, so Spark plans a hash or sort-merge join.
    """
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def join_checked(left: DataFrame, right: DataFrame, on, how: str = "inner",
                 max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Join, broadcasting ``right`` only when its measured size allows it.

    ``right`` is materialized once in the shared checkpoint folder and its
    values are measured; up to ``max_broadcast_bytes`` it is broadcast, so the
    (large) left side is probed in place without a shuffle. Above the bound
    the join is planned as usual and shuffles both sides.
    """
    right = cut_lineage(right)
    if stored_bytes(right) <= max_broadcast_bytes:
        right = F.broadcast(right)
    return left.join(right, on, how)


def stored_bytes(rows: DataFrame) -> int:
    """About how many bytes the rows take in memory: their values as text, and 16 for each value."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)).cast("long") + 16
             for c in rows.columns]
    return rows.agg(F.sum(sum(sizes, F.lit(0)))).first()[0] or 0
