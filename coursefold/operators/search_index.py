"""Inverted index of titles that answers literal searches for any part of a word.

Besides the postings, the index holds each distinct token under all its runs
of three characters. A search reads the few tokens that have all runs of its
term, checks them, and looks up their postings; no title is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from coursefold.functions.text import WHITESPACE_CLASS, fold_case
from coursefold.sources.tables import current_snapshot, make_current, new_snapshot

GRAM = 3


def title_tokens(catalog: DataFrame) -> DataFrame:
    """``(token, _id, occurrences)``: the case-folded words of every title."""
    words = catalog.select("_id", F.explode(F.split(fold_case("title"), WHITESPACE_CLASS)).alias("token"))
    return words.filter("token <> ''").groupBy("token", "_id").agg(F.count("*").alias("occurrences"))


def grams(text: Column) -> Column:
    """All different runs of three characters; none for a shorter text."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - GRAM + 1, F.lit(1))),
                       lambda i: F.substr(text, i, F.lit(GRAM)))
    return F.array_distinct(F.filter(runs, lambda g: F.char_length(g) == GRAM))


def store_index(catalog: DataFrame, location: str) -> DataFrame:
    """Write the index of all titles, replacing an earlier one at once, and return its postings.

    Both tables are sorted, so a search skips all files and row groups that can't hold its words.
    """
    spark, snapshot = catalog.sparkSession, new_snapshot(location)
    (title_tokens(catalog).repartitionByRange("token", "_id").sortWithinPartitions("token", "_id")
     .write.parquet(f"{snapshot}/postings"))
    postings = spark.read.parquet(f"{snapshot}/postings")
    (postings.select("token").distinct().select(F.explode(grams(F.col("token"))).alias("gram"), "token")
     .repartitionByRange("gram", "token").sortWithinPartitions("gram", "token")
     .write.parquet(f"{snapshot}/grams"))
    make_current(spark, snapshot)
    return postings


def search_index(spark: SparkSession, location: str, term: str) -> DataFrame:
    """``_id`` of every catalog row with ``term`` inside a word of its title, ignoring case.

    The term is taken literally. One with white space would span words and is an error.
    """
    snapshot = current_snapshot(spark, location)
    if snapshot is None:
        raise FileNotFoundError(f"no index at {location}")
    folded, wanted, spaced = spark.range(1).select(
        fold_case(F.lit(term)), grams(fold_case(F.lit(term))),
        F.regexp_like(F.lit(term), F.lit(WHITESPACE_CLASS))).first()
    if spaced or not term:
        raise ValueError("the index answers terms of one word or a part of it")
    postings = spark.read.parquet(f"{snapshot}/postings")
    if wanted:
        tokens = (spark.read.parquet(f"{snapshot}/grams").filter(F.col("gram").isin(wanted))
                  .groupBy("token").agg(F.count("*").alias("n")).filter(F.col("n") == len(wanted))
                  .filter(F.contains("token", F.lit(folded))).select("token"))
        postings = postings.join(tokens, "token", "left_semi")
    else:
        postings = postings.filter(F.contains("token", F.lit(folded)))
    return postings.select("_id").distinct()
