"""64-bit hashes of every word of a column of texts, computed a slice at a time.

A word's hash is a polynomial in its bytes, so the hashes of all words of a
slice come from one running sum, with no Python object per word. Texts of any
length are walked in slices that end between words, which bounds the memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE_SPACE = b" \t\n\r\x0b\f"


class Words(NamedTuple):
    """Words of several texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # where each text begins in data, and the end
    hashes: np.ndarray    # (1 + number of stem lengths, words)
    starts: np.ndarray    # where each word begins in data
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Finds and hashes words: runs of bytes outside ``separators``.

    ``fold`` makes A-Z count as a-z; other letters are taken as they are.
    ``stems`` asks for more hashes, of each word's first so many bytes.
    With ``attach`` a word begins with the separators before it, so that the
    words of a text are the whole text.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, fold: bool = False,
                 stems: tuple[int, ...] = (), attach: bool = False):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        codes = np.arange(256, dtype=np.uint64)
        if fold:
            codes[65:91] += np.uint64(32)
        self.codes = mix(codes + np.uint64(0x1234567))
        self.stems, self.attach = stems, attach
        self.up, self.down = _powers(_BASE, 2 * SLICE), _powers(_BASE_INVERSE, 2 * SLICE)

    def __call__(self, texts: pa.Array) -> Words:
        """The words of every text; a null text has none."""
        data, offsets = text_bytes(texts)
        parts = [(np.empty((1 + len(self.stems), 0), np.uint64), *[np.empty(0, np.int64)] * 2)]
        at, end = int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = self._cut(data, at, end)
            breaks = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
            hashes, starts, ends = self._slice(data[at:stop], breaks)
            parts.append((hashes, starts + at, ends + at))
            at = stop
        hashes, starts, ends = (np.concatenate(x, axis=-1) for x in zip(*parts))
        return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))

    def _cut(self, data: np.ndarray, at: int, end: int) -> int:
        """The first end of a word at least ``SLICE`` bytes on, or the end of the data."""
        look = at + SLICE
        while look < end:
            word = self.is_word[data[look - 1:min(look + 4096, end)]]
            gaps = np.flatnonzero(word[:-1] & ~word[1:])
            if len(gaps):
                return look + int(gaps[0])
            look += 4096
        return end

    def _slice(self, data: np.ndarray, breaks: np.ndarray):
        n = len(data)
        if n > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * n), _powers(_BASE_INVERSE, 2 * n)
        word = np.zeros(n + 2, bool)
        word[1:-1] = self.is_word[data]
        if self.attach:
            begin = ~word[1:-1] & word[:-2]
            begin[breaks] = True
            begin[0] = True
            starts = np.flatnonzero(begin)
            ends = np.append(starts[1:], n)
        else:
            edge = word[1:] != word[:-1]
            edge[breaks] |= word[breaks + 1] & word[breaks]
            starts = np.flatnonzero(edge & word[1:])
            ends = np.flatnonzero(edge & word[:-1])
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:n], out=sums[1:])
        before, down = sums[starts], self.down[starts]
        tails = [ends, *(np.minimum(starts + k, ends) for k in self.stems)]
        return np.stack([mix((sums[t] - before) * down) for t in tails]), starts, ends


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and each text's start plus the final end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null(b"" if pa.types.is_large_binary(texts.type) else "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    # an array can be a small part of a large buffer
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and where each text's runs begin.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    place = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], runs)
    last = np.repeat(first[1:], runs)
    out = np.zeros(len(place), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(place + k < last, padded[place + k], np.uint64(0))
    return mix(out), starts


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``starts[i], starts[i] + 1, ...``, ``counts[i]`` of each, on end."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order, by sorting (faster here than ``np.unique``)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def order_of(hashes: np.ndarray) -> np.ndarray:
    """What ``np.argsort`` gives for well spread 64-bit hashes, several times as fast.

    The place of each hash takes the lowest bits of a copy, which is sorted as
    numbers. If that should leave any two out of order, they are sorted anew.
    """
    bits = np.uint64(max(1, len(hashes)).bit_length())
    packed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = hashes[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(hashes, kind="stable")


def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different hashes in ascending order, an example of each, and where each hash stands."""
    order = order_of(hashes)
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(hashes)]
    at = np.empty(len(hashes), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], order[new], at
