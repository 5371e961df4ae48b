"""Joins that choose their plan by the measured size of one side."""

from pyspark.sql import functions as F

from coursefold.operators.joins import join_checked, stored_bytes


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broadcast_is_bound_by_bytes(spark):
    left = spark.range(50).withColumnRenamed("id", "k")
    # few rows, but long ones
    right = spark.range(0, 60, 3).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 10_000).alias("long"))
    small, large = (join_checked(left, right, "k", max_broadcast_bytes=n) for n in (300_000, 100_000))
    assert "strategy=broadcast" in plan(small) and "strategy=broadcast" not in plan(large)
    assert sorted(r.k for r in small.collect()) == sorted(r.k for r in large.collect()) == list(range(0, 50, 3))


def test_size_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, None), ("\u00e9", [1, 2])], "`a.b` string, c array<int>")
    assert stored_bytes(rows.limit(0)) == 0 and 64 < stored_bytes(rows) < 100
