"""Packing tokenized documents into training sequences of a fixed length.

Which documents share a sequence depends on their lengths alone. So the plan
is made on the histogram of lengths, whose size is bounded by the sequence
length: patterns of up to three lengths that fill a sequence exactly are
enumerated, their repeat counts are fitted to the histogram by non-negative
least squares and rounded, and what is left over is packed best-fit. Spark
numbers the pieces within each length and gives each its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from coursefold.llm.byte_bpe import loaded
from coursefold.llm.rows import map_rows
from coursefold.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
_PIECE = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, each closed by the end token.

    Only longer documents are cut; their first piece takes the remainder. A
    null or empty text is its end token alone. Repeated rows give repeated
    pieces. ``tokenizer`` is a file that every executor can read.
    """
    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, numbers, starts, lengths, sums = [], [], [], [], []
        for row, ids in enumerate(loaded(tokenizer).encode(part.column(text))):
            ids = np.append(ids, END_TOKEN).astype("<u4")
            edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])) if len(ids) > size else [
                    (0, (0, len(ids)))]:
                rows.append(row)
                numbers.append(k)
                starts.append(a)
                lengths.append(b - a)
                sums.append(zlib.crc32(ids[a:b].tobytes()))
        return pa.RecordBatch.from_arrays(
            [part.column(key).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
             *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
            [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), text, cut, f"`{key}` {kind}, {_PIECE}")


def enumerate_patterns(lengths: np.ndarray, size: int, partners: int = 96) -> np.ndarray:
    """Up to three of the lengths that add up to ``size``, longest first; 0 stands for none.

    Each longest length is tried with all that fill up alone, and with at most
    ``partners`` evenly spread second lengths that leave room for a third.
    """
    have = np.zeros(size + 1, bool)
    have[lengths] = True
    have[0] = True
    found = [np.empty((0, 3), np.int64)]
    for a in lengths[::-1].tolist():
        rest = size - a
        b = np.flatnonzero(have[:min(a, rest) + 1])
        b = b[(rest - b <= b) & have[rest - b]]
        if len(b) > partners:
            b = b[np.linspace(0, len(b) - 1, partners).astype(np.int64)]
        found.append(np.stack([np.full(len(b), a), b, rest - b], 1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, sweeps: int = 6) -> np.ndarray:
    """Repeat counts ``x >= 0`` that bring the patterns' lengths closest to the histogram.

    Least squares by coordinate descent. A length's error weighs as much as
    the length, since long documents left over are the hard ones to place.
    """
    rest = counts.astype(float).tolist()
    weight = np.arange(len(counts), dtype=float).tolist()
    x = [0.0] * len(patterns)
    uses = [[(n, row.count(n)) for n in dict.fromkeys(row) if n] for row in patterns.tolist()]
    steepness = [sum(weight[n] * k * k for n, k in use) for use in uses]
    for _ in range(sweeps):
        moved = 0.0
        for p, use in enumerate(uses):
            pull = 0.0
            for n, k in use:
                pull += weight[n] * k * rest[n]
            now = x[p] + pull / steepness[p]
            change = (now if now > 0 else 0.0) - x[p]
            if change:
                x[p] += change
                moved += abs(change)
                for n, k in use:
                    rest[n] -= k * change
        if moved < 0.001 * counts.sum():
            break
    return np.array(x)


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[tuple, int]]:
    """``(lengths, repeats)`` of the sequences that hold ``counts[n]`` pieces of each length ``n``."""
    left = counts.copy()
    plan: list[tuple[tuple, int]] = []
    patterns = enumerate_patterns(np.flatnonzero(counts), size)
    repeats = fit_repeats(patterns, counts)
    # rounded down, so that the rest keeps lengths of every kind to fit together
    for p in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats >= 1)].tolist():
        use = [n for n in patterns[p].tolist() if n]
        n = min(int(repeats[p]), *(int(left[n]) // use.count(n) for n in use))
        if n > 0:
            plan.append((tuple(use), n))
            for k in use:
                left[k] -= n
    return plan + best_fit(left, size)


def best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple, int]]:
    """Best-fit decreasing on a histogram: equal sequences are filled together."""
    open_by_room: dict[int, list[tuple[tuple, int]]] = {}
    rooms: list[int] = []

    def put(room: int, lengths: tuple, n: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            insort(rooms, room)
        open_by_room[room].append((lengths, n))

    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fits = min(n, max(1, n // (size // length))) if size // length > 1 else n
                put(size - length, (length,), fits)
                n -= fits
                continue
            room = rooms[at]
            lengths, free = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room], rooms[at]
            used = min(n, free)
            if free > used:
                put(room, lengths, free - used)
            put(room - length, (*lengths, length), used)
            n -= used
    return [x for group in open_by_room.values() for x in group]


def places(plan: list[tuple[tuple, int]], size: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs of equal places in following sequences."""
    taken = np.zeros(size + 1, np.int64)
    rows, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += repeats
            offset += n
        sequence += repeats
    rows.sort()
    return dict(zip(("length", "rank", "sequence", "offset"),
                    np.array(rows, np.int64).reshape(-1, 4).T))


def pack(pieces: DataFrame, key: str = "doc_id", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    Every piece gets one place, sequences have no gaps, and few are needed.
    Pieces of one length are numbered in many groups at once, by a hash, so
    a length that a third of all pieces share is no single task's work. No
    pieces give no rows.
    """
    pieces = cut_lineage(pieces)
    numbers = {r["length"]: r["n"] for r in
               pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    counts = np.zeros(size + 1, np.int64)
    counts[list(numbers)] = list(numbers.values())
    table = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, size), size))
    groups = 64 + int(counts.sum()) // 20_000
    split = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(groups)))
    before = (split.groupBy("length", "_group").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(
                  Window.partitionBy("length").orderBy("_group")) - F.col("_n")).drop("_n"))
    within = Window.partitionBy("length", "_group").orderBy(key, "piece")
    ranked = (split.withColumn("_rank", F.row_number().over(within) - 1)
              .join(before, ["length", "_group"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank")))

    def place(batches):
        t = table.value
        # one ascending number for a length and a rank, so that one search finds the run
        top = int(counts.max()) + 1
        runs = t["length"] * top + t["rank"]
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(runs, batch.column("length").to_numpy() * top + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(t["sequence"][at] + rank - t["rank"][at]),
                                      pa.array(t["offset"][at])],
                batch.schema.names[:-1] + ["sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack whole documents; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(docs, tokenizer, key, text, size), key, size)
