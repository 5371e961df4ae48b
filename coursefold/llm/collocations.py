"""Phrases whose words stand together much more often than apart, per language.

Counts come from suffix subtrees cut off at four words. A suffix here is the
run of words from one place in a text to the end of its piece. The suffixes
are partitioned by their first two words: pairs are counted first, rare ones
and all suffixes behind them are left out, and the others are put into groups
that fit a memory budget. A pair too frequent for one group is split by its
third word. Each group builds its subtree on its own, and the number of times
that a phrase occurs is the total of the leaves below it.

Words are known by 64-bit hashes while they are counted, so two of a billion
different words could be taken for one with a chance of about 1 in 40.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

import coursefold
from coursefold.llm.rows import batches_of, map_rows
from coursefold.llm.word_hashes import WordHasher, expand, mix, places
from coursefold.session import cut_lineage, ship_package

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
#: Suffixes that one group of prefixes may hold.
GROUP_SUFFIXES = 1 << 19
#: Bits of the filters that say which words and pairs are frequent: 16 MB, whatever the corpus.
FILTER_BITS = 1 << 27
TEXT_BYTES = 3 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def joined(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """One hash for two words on end."""
    return mix(keys * _STEP + following)


class WordKeys:
    """A key for every word of some texts, different for each language, and which words follow
    each other inside a piece."""

    def __init__(self):
        self.hasher = WordHasher(b" \t" + PIECE_ENDS, fold=True)
        self.ends_piece = np.zeros(256, bool)
        self.ends_piece[list(PIECE_ENDS)] = True
        self.seeds: dict[str, int] = {}

    def seed(self, lang: str) -> int:
        if lang not in self.seeds:
            self.seeds[lang] = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())
        return self.seeds[lang]

    def __call__(self, part: pa.RecordBatch):
        words = self.hasher(part.column("text"))
        seeds = np.array([self.seed(x) for x in part.column("lang").to_pylist()], np.uint64)
        keys = mix(words.hashes[0] + np.repeat(seeds, np.diff(words.first)))
        ended = np.append(0, np.cumsum(self.ends_piece[words.data], dtype=np.int64))
        follows = np.zeros(len(keys), bool)
        follows[:-1] = ended[words.starts[1:]] == ended[words.ends[:-1]]
        last = words.first[1:] - 1
        follows[last[last >= 0]] = False
        return words, keys, follows


def counted_words(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, key, word, n)`` of the words that occur ``least`` times or more in a language, and
    a row without a word for each language's number of words."""
    read = WordKeys()

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        words, keys, _ = read(part)
        found, example, at = places(keys)
        starts, sizes = words.starts[example], words.ends[example] - words.starts[example]
        letters = _LOWER[words.data[expand(starts, sizes)]]
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        strings = pa.StringArray.from_buffers(len(found), pa.py_buffer(ends), pa.py_buffer(letters))
        text_of = np.searchsorted(words.first, example, "right") - 1
        langs = part.column("lang")
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([langs.take(pa.array(text_of)), langs]),
             pa.array(np.append(found, np.zeros(len(langs), np.uint64)).view(np.int64)),
             pa.concat_arrays([strings, pa.nulls(len(langs), pa.string())]),
             pa.array(np.append(np.bincount(at, minlength=len(found)), np.diff(words.first)))],
            ["lang", "key", "word", "n"])

    rows = map_rows(docs, "text", count, "lang string, key long, word string, n long", TEXT_BYTES)
    return (rows.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | F.col("word").isNull()))


def key_filter(rows: DataFrame, key: str) -> np.ndarray:
    """One bit for each remainder of the keys, packed: says of no key in ``rows`` that it isn't there."""
    bit = F.col(key).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    found = (rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        out[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def counted_pairs(docs: DataFrame, frequent_words: np.ndarray, least: int) -> DataFrame:
    """``(pair, n)`` of the pairs of words that may occur ``least`` times or more."""
    read = WordKeys()

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        _, keys, follows = read(part)
        known = passes(frequent_words, keys)
        first = np.flatnonzero(follows & known & np.append(known[1:], False))
        pairs = np.sort(joined(keys[first], keys[first + 1]))
        new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        return pa.RecordBatch.from_arrays(
            [pa.array(pairs[new].view(np.int64)), pa.array(np.diff(np.append(new, len(pairs))))],
            ["pair", "n"])

    return (map_rows(docs, "text", count, "pair long, n long", TEXT_BYTES)
            .groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def suffixes(docs: DataFrame, frequent_pairs: np.ndarray, large: np.ndarray, groups: int) -> DataFrame:
    """``(part, w1, w2, w3, w4, n)``: the suffixes behind frequent pairs, and how often each occurs.

    A suffix ends where a pair is rare, since no longer phrase can be frequent;
    words beyond are 0. ``part`` is the group of the suffix's prefix.
    """
    read = WordKeys()

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        _, keys, follows = read(part)
        at = np.flatnonzero(follows)
        pairs = np.zeros(len(keys) + LONGEST, np.uint64)
        pairs[at] = joined(keys[at], keys[at + 1])
        goes_on = np.zeros(len(pairs), bool)
        goes_on[at] = passes(frequent_pairs, pairs[at])
        at = np.flatnonzero(goes_on)
        keys = np.append(keys, np.zeros(LONGEST, np.uint64))
        third = goes_on[at + 1]
        fourth = third & goes_on[at + 2]
        words = [keys[at], keys[at + 1], np.where(third, keys[at + 2], 0), np.where(fourth, keys[at + 3], 0)]
        whole = joined(joined(pairs[at], words[2]), words[3])
        found, example, where = places(whole)
        words = [w[example] for w in words]
        prefix = pairs[at][example]
        prefix = np.where(np.isin(prefix, large), joined(prefix, words[2]), prefix)
        return pa.RecordBatch.from_arrays(
            [pa.array((prefix % np.uint64(groups)).astype(np.int32)),
             *(pa.array(w.view(np.int64)) for w in words),
             pa.array(np.bincount(where, minlength=len(found)))],
            ["part", "w1", "w2", "w3", "w4", "n"])

    return map_rows(docs, "text", cut, "part int, w1 long, w2 long, w3 long, w4 long, n long", TEXT_BYTES)


def subtree_totals(table: pa.Table, least: int) -> pa.Table:
    """The phrases of one group of prefixes with the totals of the leaves below them.

    Pairs come whatever their total, as other groups may hold the rest of it.
    """
    words = np.stack([table[f"w{i}"].to_numpy() for i in range(1, LONGEST + 1)])
    order = np.lexsort(words[::-1])
    words, leaves = words[:, order], table["n"].to_numpy()[order]
    new = np.zeros(len(leaves), bool)
    new[:1] = True
    found, totals = [], []
    for depth in range(LONGEST):
        new[1:] |= words[depth, 1:] != words[depth, :-1]
        if depth:
            starts = np.flatnonzero(new)
            total = np.add.reduceat(leaves, starts) if len(starts) else leaves
            keep = (words[depth, starts] != 0) & ((total >= least) | (depth == 1))
            ends = np.arange(keep.sum() + 1, dtype=np.int32) * (depth + 1)
            found.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(words[:depth + 1, starts[keep]].T.ravel())))
            totals.append(total[keep])
    return pa.table({"words": pa.concat_arrays(found), "n": np.concatenate(totals)})


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The words of ``counted_words``, and ``(words, n)`` of all phrases of two to four words that
    occur ``least`` times or more, as arrays of word keys."""
    ship_package(docs.sparkSession, coursefold)
    words = cut_lineage(counted_words(docs, least))
    pairs = cut_lineage(counted_pairs(
        docs, key_filter(words.filter(F.col("word").isNotNull()), "key"), least))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    # at most total / GROUP_SUFFIXES pairs are this frequent
    large = pairs.filter(F.col("n") > GROUP_SUFFIXES).select("pair").toArrow()["pair"].to_numpy()
    groups = total // GROUP_SUFFIXES + 1
    found = (suffixes(docs, key_filter(pairs, "pair"), large.view(np.uint64), groups)
             .groupBy("part").applyInArrow(lambda t: subtree_totals(t, least), "words array<long>, n long"))
    return words, found.groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _parts(words: Column, size: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice(words, i, n))))


def mine(docs: DataFrame, least: int = 30, first: int = 2000, text: str = "text",
         lang: str = "lang") -> DataFrame:
    """The ``first`` most cohesive phrases of two to four words of each language.

    A-Z count as a-z. White space parts words, and ``. , ; : ! ?`` and line
    ends part pieces, which no phrase crosses. A phrase that occurs ``a >= least``
    times and falls into a first and a second part, with ``l`` and ``r``
    occurrences, scores ``floor(2000000 a / (l + r))``; its weakest cut counts. A
    phrase is left out when 80 in 100 of its occurrences or more lie inside one
    longer phrase. Ties go to the more frequent phrase, then to the smaller one.

    Returns ``lang, rank`` (from 1), ``phrase, a, l, r, n`` (words of the language),
    ``score``. Null texts have no words; a null language is ``und``. Repeated rows
    count each time; other columns are ignored.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    with batches_of(docs.sparkSession, TEXT_BYTES):
        words, phrases = phrase_counts(docs, least)
        phrases = cut_lineage(phrases)
    counts = phrases.unionByName(
        words.filter(F.col("word").isNotNull()).select(F.array("key").alias("words"), "n"))
    size = F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for side, part in (("l", F.slice("words", F.lit(1), F.col("k"))),
                       ("r", F.slice("words", F.col("k") + 1, size - F.col("k")))):
        cuts = cuts.withColumn("_part", part).join(
            counts.select(F.col("words").alias("_part"), F.col("n").alias(side)), "_part").drop("_part")
    score = F.expr("cast(a as decimal(38, 0)) * 2000000 div (cast(l as decimal(38, 0)) + r)")
    weakest = (cuts.withColumn("score", score).groupBy("words", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.*"))
    inside = (phrases.filter(size > 2).select("n", F.explode(_parts(F.col("words"), size)).alias("words"))
              .groupBy("words").agg(F.max("n").alias("longer")))
    kept = weakest.join(inside, "words", "left").filter(
        "longer is null or cast(longer as decimal(38, 0)) * 100 < cast(a as decimal(38, 0)) * 80")
    named = (kept.select("*", F.posexplode("words").alias("at", "key"))
             .join(words.filter(F.col("word").isNotNull()).select("key", "lang", "word"), "key")
             .groupBy("words", "a", "l", "r", "score", "lang")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))),
                                           lambda x: x["word"]), " ").alias("phrase")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # a language's phrases are many, so shares of them are ranked first
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    named = named.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= first)
    order = Window.partitionBy("lang").orderBy(*order)
    totals = words.filter(F.col("word").isNull()).select("lang", "n")
    return (named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= first)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
