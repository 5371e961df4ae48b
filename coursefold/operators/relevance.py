"""Relevance ranking: cosine of weighted word vectors, without scoring weak candidates.

Every word has a list of the records that hold it, with its share of the
record's unit vector. A few records that are strongest in a query's best words
are scored first, and its ``k``-th best score is at least theirs. A word whose largest possible share, together with
those of all smaller words, can't reach that floor brings no candidate, and neither does
a record whose share and all that the other words could add stay below it.
Only the candidates left are scored on all their words.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window, functions as F

from coursefold.operators.features import compose_corpus
from coursefold.session import cut_lineage

DECIMALS = 9
SEED_WORDS = 3
_SLACK = 1e-8       # more than rounding can move a score


def word_counts(texts: DataFrame, key: str) -> DataFrame:
    """``(key, word, tf)`` of the lower-cased words of ``text``, without English stop words."""
    tokens = Tokenizer(inputCol="text", outputCol="tokens").transform(texts.select(key, "text"))
    kept = StopWordsRemover(inputCol="tokens", outputCol="kept", caseSensitive=False).transform(tokens)
    return (kept.select(key, F.explode("kept").alias("word")).filter("word <> ''")
            .groupBy(key, "word").agg(F.count("*").alias("tf")))


def word_weights(counts: DataFrame, records: int) -> DataFrame:
    """``(word, idf)``: rarer words count more; one that all records hold counts nothing."""
    return counts.groupBy("word").agg(F.count("*").alias("df")).select(
        "word", F.log((F.lit(records) + 1.0) / (F.col("df") + 1.0)).alias("idf")).filter("idf > 0")


def unit_vectors(counts: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """``(key, word, share)``: each word's part of the text's vector of length 1."""
    weighted = counts.join(weights, "word").select(key, "word", (F.col("tf") * F.col("idf")).alias("w"))
    lengths = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return weighted.join(lengths, key).select(key, "word", (F.col("w") / F.col("length")).alias("share"))


def record_words(records: DataFrame) -> tuple[DataFrame, int]:
    """The words of every record's title and description, and the number of records with text."""
    corpus = compose_corpus(records, keep=())
    return word_counts(corpus, "_id"), corpus.count()


def best_records(queries: DataFrame, postings: DataFrame, key: str, k: int) -> DataFrame:
    """``(key, _id, score, position)``: the ``k`` records that fit each query best.

    ``queries`` holds ``(key, word, share)`` and ``postings`` ``(_id, word, share)``. Scores are
    rounded to 9 decimals and above 0; ties go to the smaller ``_id``.
    """
    used = cut_lineage(postings.join(queries.select("word").distinct(), "word", "left_semi"))
    down = Window.partitionBy("word").orderBy(F.desc("share"))
    strongest = cut_lineage(used.withColumn("place", F.row_number().over(down)).filter(F.col("place") <= k))
    tops = strongest.groupBy("word").agg(F.max("share").alias("most"))
    bounded = cut_lineage(queries.join(tops, "word").withColumn("bound", F.col("share") * F.col("most")))

    def scored(candidates: DataFrame) -> DataFrame:
        return (candidates.join(queries.withColumnRenamed("share", "q"), key).join(used, ["_id", "word"])
                .groupBy(key, "_id").agg(F.sum(F.col("q") * F.col("share")).alias("score")))

    def best(scores: DataFrame) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), "_id")
        return scores.withColumn("position", F.row_number().over(order).cast("int")).filter(F.col("position") <= k)

    falling = Window.partitionBy(key).orderBy(F.desc("bound"), "word")
    seeds = (bounded.withColumn("nth", F.row_number().over(falling)).filter(F.col("nth") <= SEED_WORDS)
             .select(key, "word").join(strongest.select("word", "_id"), "word").select(key, "_id").distinct())
    floors = best(scored(seeds)).filter(F.col("position") == k).select(key, (F.col("score") - _SLACK).alias("floor"))
    rising = Window.partitionBy(key).orderBy("bound", "word")
    leading = (bounded.join(floors, key, "left").fillna(0.0, "floor")
               .withColumn("others", F.sum("bound").over(Window.partitionBy(key)) - F.col("bound"))
               .withColumn("so_far", F.sum("bound").over(rising.rowsBetween(Window.unboundedPreceding, 0)))
               .filter("so_far >= floor").select(key, "word", F.col("share").alias("q"), "floor", "others"))
    candidates = (leading.join(used, "word").filter("q * share + others >= floor").select(key, "_id").distinct())
    return best(scored(candidates).withColumn("score", F.round("score", DECIMALS)).filter("score > 0"))
