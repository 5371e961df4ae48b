"""Nearest known words within two edits, found by the parts that edits leave whole.

A known word is cut into three parts. Two edits leave one of them as it is, moved by
two places at most, so a misspelt word holds it too. Words that share such
a part are compared; all others are too far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

EDITS = 2
_PARTS = EDITS + 1


def _cut(length: Column, part: int) -> tuple[Column, Column]:
    """Start (from 1) and size of one part of a word of ``length`` characters."""
    start, end = F.floor(length * part / _PARTS), F.floor(length * (part + 1) / _PARTS)
    return (start + 1).cast("int"), (end - start).cast("int")


def _keys_of_known(word: Column) -> Column:
    length = F.char_length(word)
    return F.array(*(F.struct(length.alias("length"), F.lit(i).alias("part"),
                              F.substr(word, *_cut(length, i)).alias("text")) for i in range(_PARTS)))


def _keys_of_unknown(word: Column) -> Column:
    """The parts that a known word near ``word`` could have, for each length it could have."""
    found = []
    for change in range(-EDITS, EDITS + 1):
        length = F.char_length(word) + change
        for i in range(_PARTS):
            start, size = _cut(length, i)
            for moved in range(-EDITS, EDITS + 1):
                inside = (length > 0) & (start + moved > 0) & (start + moved + size <= F.char_length(word) + 1)
                found.append(F.when(inside, F.struct(length.alias("length"), F.lit(i).alias("part"),
                                                     F.substr(word, start + moved, size).alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def nearest_words(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``(word, nearest)`` for each ``word`` of ``unknown`` with a known word near enough.

    Near enough is at most two insertions, deletions or replacements of characters, and fewer
    than half the word's length. Ties go to the word with more ``records``, then the smaller one.
    """
    keyed = known.select(F.col("word").alias("known"), "records", F.explode(_keys_of_known(F.col("word"))).alias("key"))
    pairs = (unknown.select("word", F.explode(_keys_of_unknown(F.col("word"))).alias("key"))
             .join(keyed, "key").select("word", "known", "records").distinct())
    distance = F.levenshtein("word", "known", EDITS)
    near = pairs.withColumn("distance", distance).filter(
        (F.col("distance") >= 0) & (F.col("distance") * 2 < F.char_length("word")))
    return near.groupBy("word").agg(F.min(F.struct("distance", -F.col("records"), "known")).alias("best")).select(
        "word", F.col("best.known").alias("nearest"))
