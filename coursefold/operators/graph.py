"""Connected components of an undirected edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursefold.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where component is the smallest node id of its component.

    Edges are rewritten until every node points at the smallest node it can
    reach. A round links each node's larger neighbours, then its smaller ones,
    to the smallest of them, which roughly halves the length of any chain, so
    a chain of a million nodes takes some twenty rounds. Minima are combined
    map-side and neighbours are found by joins, so a node with very many edges
    is no single task's work. The rounds end when an edge list comes back
    unchanged; there is no limit on them.
    """
    links = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).filter(
        "a <> b").distinct()
    links, before = cut_lineage(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = _link_smaller(_link_larger(links))
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = cut_lineage(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    return cut_lineage(links.select(F.col("b").alias("a"), F.col("a").alias("b")).filter("b > a").join(least, "a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = cut_lineage(links.groupBy("a").agg(F.min("b").alias("m")))
    moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return cut_lineage(moved.unionByName(least.withColumnRenamed("m", "b")).distinct())
