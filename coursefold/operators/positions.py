"""1-based positions within a group in sort order, without one task per group.

A window ``row_number() over (partition by g order by k)`` sends a whole
group to one task; the unfiltered browse query's group is the whole
catalog. Instead the sort key is cut into order-preserving buckets (a fixed
prefix of the key): each ``(group, bucket)`` is numbered on its own, and the
sizes of the earlier buckets of the group -- a table with one row per
bucket, at most ``alphabet ** prefix_len`` rows per group -- are added as an
offset. Every step is deterministic, so a recomputed task after a lost
executor yields the same positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coursefold.operators.joins import null_safe_join


def prefix_length(size_col: str, rows_per_bucket: int = 50_000, alphabet: int = 16,
                  max_len: int = 4):
    """Prefix length giving about ``rows_per_bucket`` rows per bucket for keys
    spread evenly over ``alphabet`` symbols (hex ids): 0 for small groups."""
    size = F.col(size_col)
    out = F.lit(max_len)
    for n in range(max_len - 1, -1, -1):
        out = F.when(size <= F.lit(rows_per_bucket * alphabet ** n), F.lit(n)).otherwise(out)
    return out


def positions_within(df: DataFrame, group_cols, order_col: str, prefix_len: int = 3,
                     name: str = "position", size_col: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row inside its group by ``order_col``.

    ``order_col`` must be a string column, unique within a group. Strings
    compare by their UTF-8 bytes, and a prefix of them orders the buckets
    consistently with the full strings. With ``size_col`` (the group's row
    count on every row) the prefix length follows the group size, so small
    groups stay one bucket and only large ones are split.
    """
    group_cols = list(group_cols)
    length = prefix_length(size_col) if size_col else F.lit(prefix_len)
    bucket = F.substring(F.col(order_col), F.lit(1), length)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    joined = null_safe_join(tagged, offsets.drop("_n"), [*group_cols, "_bucket"])
    return (joined.withColumn(name, F.col("_offset") + F.row_number().over(inner))
                  .drop("_bucket", "_offset"))


def seek_position(df: DataFrame, order_col: str, skip: int, rows: int = 50_000,
                  step: int = 3) -> tuple[str, int]:
    """A value near row ``skip`` of the sorted table, and how many rows come before it.

    Counts rows by a prefix of the string ``order_col``, picks the prefix
    that holds the wanted row, and goes on with longer ones until at most
    ``rows`` rows share it. Only counts are shuffled, so a page deep in a
    large table needs no sort of the table. Past the end, the last prefix is
    given. ``order_col`` holds no nulls.
    """
    start, before = "", 0
    while True:
        length = len(start) + step
        ends = (df.filter(F.col(order_col).startswith(start))
                .groupBy(F.substring(order_col, 1, length).alias("prefix"))
                .agg(F.count(F.lit(1)).alias("n"))
                # one row for each prefix, so this window is small
                .withColumn("end", F.sum("n").over(Window.orderBy("prefix")) + F.lit(before)))
        found = (ends.orderBy(F.col("end") <= skip, F.when(F.col("end") > skip, F.col("end")),
                              F.desc("end")).first())
        if found is None:
            return start, before
        start, before = found["prefix"], found["end"] - found["n"]
        if found["n"] <= rows or len(start) < length:
            return start, before
