"""Search jobs: the stored title index, relevance ranking and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursefold.functions.text import WHITESPACE_CLASS
from coursefold.operators import relevance as R
from coursefold.operators.catalog import latest_per_record
from coursefold.operators.search_index import store_index
from coursefold.operators.spelling import nearest_words
from coursefold.session import cut_lineage, scratch_location
from coursefold.sources.tables import TableSet

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def catalog_search_index(spark: SparkSession, tables: str, index_location: str | None = None) -> DataFrame:
    """Store the inverted index of all catalog titles and return its postings.

    ``operators.search_index.search_index`` answers literal terms from the stored index.
    """
    return store_index(TableSet(spark, tables).catalog, index_location or scratch_location(spark, "title_index"))


def ranked_search(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """For every search term in the request log, the ``k`` records that fit it best."""
    t = TableSet(spark, tables)
    records = latest_per_record(t.catalog)
    counts, n = R.record_words(records)
    counts = cut_lineage(counts)
    weights = cut_lineage(R.word_weights(counts, n))
    spaced = F.regexp_replace(F.lower("search"), f"{WHITESPACE_CLASS}+", " ")
    terms = t.browse_requests.select(F.trim(spaced).alias("term")).filter("term <> ''").distinct()
    queries = cut_lineage(R.unit_vectors(R.word_counts(terms.withColumn("text", F.col("term")), "term"), weights, "term"))
    postings = cut_lineage(R.unit_vectors(counts, weights, "_id"))
    found = R.best_records(queries, postings, "term", k)
    return found.join(records.select("_id", "title"), "_id").select("term", "position", "_id", "title", "score")


def correct_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Every typed search with a word that no title holds, and its correction if there is one."""
    t = TableSet(spark, tables)

    def words(text: str):
        return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.lower(w))

    known = cut_lineage(latest_per_record(t.catalog).select(F.explode(F.array_distinct(words("title"))).alias("word"))
                        .groupBy("word").agg(F.count("*").alias("records")))
    terms = cut_lineage(t.typed_searches.select(F.array_join(words("term"), " ").alias("term")).filter("term <> ''")
                        .groupBy("term").agg(F.count("*").alias("searches")))
    placed = terms.select("term", F.posexplode(F.split("term", " ")).alias("at", "word"))
    unknown = cut_lineage(placed.select("word").distinct().join(known, "word", "left_anti"))
    nearest = unknown.join(nearest_words(unknown, known), "word", "left").withColumn("unknown", F.lit(True))
    put = F.transform(F.sort_array(F.collect_list(F.struct("at", F.coalesce("nearest", "word").alias("word")))),
                      lambda x: x["word"])
    made = placed.join(nearest, "word", "left").groupBy("term").agg(
        F.array_join(put, " ").alias("corrected"), F.count("unknown").alias("unknown"), F.count("nearest").alias("near"))
    return made.filter("unknown > 0").join(terms, "term").select(
        "term", "searches", F.when(F.col("near") > 0, F.col("corrected")).alias("corrected"))
