"""Near-duplicate join: texts whose sets of word n-grams have a high Jaccard similarity.

MinHash signatures are cut into bands, and texts that agree on a whole band
are compared on their full n-gram sets. Texts with equal sets are one class
from the start, so a text copied a million times is compared once. Groups of
candidates are cut into tiles of bounded size; a task compares two tiles and
returns counts and a few links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

import coursefold
from coursefold.llm.rows import map_rows
from coursefold.llm.word_hashes import WordHasher, mix, order_of, windows
from coursefold.operators.graph import connected_components
from coursefold.session import cut_lineage, ship_package

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
HASHES = 256
#: N-gram sets in a tile and n-grams in it, about, unless one set alone has more.
TILE_SETS, TILE_GRAMS = 256, 100_000


def choose_bands(similarity: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that still find a pair with probability ``recall``.

    A pair as similar as ``similarity`` agrees on a band of ``r`` rows with
    probability ``similarity ** r``. Longer bands bring fewer false candidates.
    """
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity ** rows) ** bands >= recall:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach a recall of {recall} at {similarity}")


class NgramSets:
    """Sets of hashed word n-grams, and their band hashes, for arrays of texts."""

    def __init__(self, words: int, bands: int, rows: int):
        self.words, self.bands, self.rows = words, bands, rows
        self.hasher = WordHasher()
        seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
        self.factor = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        self.shift = seeds.astype(np.uint32)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sorted different n-gram hashes of each text on end, and where each set begins."""
        words = self.hasher(texts)
        grams, starts = windows(words.hashes[0], words.first, self.words)
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        order = order_of(grams)
        order = order[np.argsort(owner[order], kind="stable")]
        grams = grams[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[:len(grams)]
        return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))

    def band_hashes(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash for each text and band; texts must have one n-gram at least."""
        short = (grams >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(starts) - 1, self.bands), np.uint64)
        for band in range(self.bands):
            total = np.full(len(out), band + 1, np.uint64)
            for k in range(band * self.rows, (band + 1) * self.rows):
                least = np.minimum.reduceat((short ^ self.shift[k]) * self.factor[k], starts[:-1])
                total = mix(total * np.uint64(0x9E3779B97F4A7C15) + least)
            out[:, band] = total
        return out


def set_ids(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each set that equal sets share, and no others."""
    sums = np.append(np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64))
    return mix(np.diff(sums[starts]) + np.diff(starts).astype(np.uint64)).view(np.int64)


def signatures(docs: DataFrame, key: str, text: str, words: int, bands: int, rows: int) -> DataFrame:
    """``(key, set_id, grams, bands)`` of every row; a text without words has a null set."""
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        tool = _tool(words, bands, rows)
        grams, starts = tool.sets(part.column(text))
        some = np.diff(starts) > 0
        hashes = np.zeros((len(some), bands), np.uint64)
        if some.any():
            hashes[some] = tool.band_hashes(grams, np.append(starts[:-1][some], starts[-1]))
        flat = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands, pa.int32()),
                                        pa.array(hashes.ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [part.column(key), pa.array(set_ids(grams, starts), mask=~some),
             pa.array(np.diff(starts)), flat], [key, "set_id", "grams", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), text, make,
                    f"`{key}` {kind}, set_id long, grams long, bands array<long>")


_TOOLS: dict[tuple, NgramSets] = {}


def _tool(*settings: int) -> NgramSets:
    if settings not in _TOOLS:
        _TOOLS[settings] = NgramSets(*settings)
    return _TOOLS[settings]


def compare_tiles(left: dict, right: dict | None, similarity: float):
    """Similar pairs between two tiles, or within one: ``(rows, columns)`` of their sets.

    A tile holds the sets' n-grams on end and their sizes. N-grams that occur
    once can't be shared, so only the others take part in the matrix product.
    """
    both = left if right is None else {k: np.concatenate([left[k], right[k]]) for k in left}
    grams, sizes = both["grams"], both["sizes"]
    order = np.argsort(grams)
    ordered = grams[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    column = np.empty(len(grams), np.int64)
    column[order] = np.cumsum(new) - 1
    shared = np.flatnonzero(np.bincount(column) > 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    n = len(left["sizes"])
    common = np.zeros((n, len(sizes) - (n if right is not None else 0)), np.float32)
    place = np.full(len(grams) + 1, -1)
    for at in range(0, len(shared), 4096):
        part = shared[at:at + 4096]
        place[:] = -1
        place[part] = np.arange(len(part))
        used = place[column]
        here = np.zeros((len(sizes), len(part)), np.float32)
        here[owner[used >= 0], used[used >= 0]] = 1
        common += here[:n] @ (here if right is None else here[n:]).T
    a, b = sizes[:n, None], sizes if right is None else sizes[n:]
    linked = common >= similarity * (a + b - common) - 1e-4
    return np.nonzero(np.triu(linked, 1) if right is None else linked)


def similar_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                    similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``(key, class_id, links)`` for every row of ``docs``.

    ``links`` counts the other rows whose n-gram set is at least ``similarity``
    alike, copies included; ``class_id`` is the least key among all rows that
    such links connect. A pair at the threshold is found with probability
    ``recall``, more similar ones nearly always; every pair found is checked on
    the full sets. A text with fewer than ``words`` words is one n-gram of all
    its words. Texts that are null or without words link to nothing and are
    their own classes. Repeated rows are copies of each other. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession, coursefold)
    bands, rows = choose_bands(similarity, recall)
    signed = cut_lineage(signatures(docs, key, text, words, bands, rows))
    sets = signed.filter("set_id is not null").groupBy("set_id").agg(
        F.min(key).alias("least"), F.count("*").alias("copies"), F.first("grams").alias("grams"),
        F.first("bands").alias("bands"))
    sets = cut_lineage(sets)
    groups = candidate_groups(sets)
    # one row of each set brings the text back, for candidates only
    members = groups.join(sets.select(F.col("set_id").alias("node"), "least", "copies", "grams"), "node")
    tiles = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / TILE_SETS, F.sum("grams") / TILE_GRAMS)).cast("long").alias("tiles"))
    members = members.drop("grams").join(tiles, "component")
    grams = gram_sets(docs.select(F.col(key).alias("least"), F.col(text).alias("text"))
                      .join(members, "least"), words)
    counts, links = compare_groups(grams, similarity)
    linked = connected_components(links, "a", "b").select(
        F.col("node").alias("set_id"), F.col("component"))
    classes = (sets.select("set_id", "least", "copies").join(counts, "set_id", "left")
               .join(linked, "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    names = classes.groupBy("component").agg(F.min("least").alias("class_id"))
    found = classes.join(names, "component").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    wordless = signed.filter("set_id is null").select(
        key, F.col(key).alias("class_id"), F.lit(0).cast("long").alias("links"))
    return (signed.filter("set_id is not null").select(key, "set_id").join(found, "set_id")
            .select(key, F.coalesce("class_id", key).alias("class_id"), F.col("links").cast("long"))
            .unionByName(wordless))


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``(node, component)``: sets that bands connect, without those that no band does."""
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
              .filter("first < last").select("band", "first"))
    links = banded.join(shared, "band").filter("set_id <> first").select("set_id", "first").distinct()
    return cut_lineage(connected_components(links, "set_id", "first"))


def gram_sets(members: DataFrame, words: int) -> DataFrame:
    """Add the packed n-gram set of each candidate, which replaces its text."""
    fields = ["node", "component", "tiles", "copies"]

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, starts = _tool(words, 1, 1).sets(part.column("text"))
        packed = [grams[a:b].tobytes() for a, b in zip(starts.tolist(), starts[1:].tolist())]
        made = pa.RecordBatch.from_arrays([*(part.column(c) for c in fields),
                                           pa.array(packed, pa.binary())], [*fields, "grams"])
        # another row may have the key of a set's row, but not its text
        return made.filter(pa.array(set_ids(grams, starts) == part.column("node").to_numpy()))

    return map_rows(members.select(*fields, "text"), "text", make,
                    "node long, component long, tiles long, copies long, grams binary")


def compare_groups(grams: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links of each set, and few links ``(a, b)`` that connect all that are linked.

    A group's sets are dealt to tiles by hash. Every pair of tiles is one
    small task of its own, so the largest group takes more tasks, not longer ones.
    """
    dealt = (grams.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("node", "copies", "grams", "component", "tile",
                     F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        # repeated rows bring the same set twice
        once = np.unique(table["node"].to_numpy(), return_index=True)[1]
        table = table.take(pa.array(once))
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        tile, low, high = (table[c].to_numpy() for c in ("tile", "low", "high"))

        def packed(rows):
            return {"grams": np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in rows)]),
                    "sizes": np.array([len(sets[i]) for i in rows], np.int64)}

        left = np.flatnonzero(tile == low[0])
        right = left if low[0] == high[0] else np.flatnonzero(tile == high[0])
        a, b = compare_tiles(packed(left), None if low[0] == high[0] else packed(right), similarity)
        a, b = left[a], right[b]
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        # each set names the least set that it meets here along links
        root = np.arange(len(nodes))
        while True:
            least = root.copy()
            np.minimum.at(least, a, root[b])
            np.minimum.at(least, b, root[a])
            least = least[least]
            if (least == root).all():
                break
            root = least
        some = links > 0
        return pa.table({"set_id": nodes[some], "links": links[some].astype(np.int64),
                         "root": nodes[root[some]]})

    found = cut_lineage(dealt.groupBy("component", "low", "high").applyInArrow(
        compare, "set_id long, links long, root long"))
    return (found.groupBy("set_id").agg(F.sum("links").alias("links")),
            found.filter("set_id <> root").select(F.col("set_id").alias("a"), F.col("root").alias("b")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The row of the least key of every class of similar rows, with its columns as they are.

    Of repeated rows one stays. Rows without a key can't be told apart and stay.
    """
    classes = similar_classes(docs.filter(F.col(key).isNotNull()), key, text, **settings)
    first = classes.filter(F.col("class_id") == F.col(key)).select(key).distinct()
    kept = docs.join(first, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(docs.filter(F.col(key).isNull()))
