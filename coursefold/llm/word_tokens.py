"""Tokens of whole texts from the tokens of their words, each worked out once.

Tokenizers that never merge across white space give a text the tokens of its
words on end. A text repeats most of its words, so looking a word up is much
cheaper than encoding it again.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from coursefold.llm.word_hashes import Words, expand, places


class WordTokens:
    """Remembers the tokens of words, by the words' 64-bit hashes, in flat arrays.

    ``encode`` gets the bytes that hold some words, and where each begins and
    ends; it returns the tokens of these words on end and each word's number.
    About ``limit`` words are remembered; beyond that only those of the last
    call stay, so the memory is bounded whatever the texts hold.
    """

    def __init__(self, encode: Callable, limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.keys = np.empty(0, np.uint64)
        self.begins = self.counts = np.empty(0, np.int64)
        self.tokens = np.empty(0, np.uint16)

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words on end, and where each text's tokens begin (and the end)."""
        keys, example, inverse = places(words.hashes[0])
        at = self._find(keys)
        new = np.flatnonzero(at < 0)
        if len(new):
            self._learn(keys, at, new, words, example[new])
            at = self._find(keys)
        counts = self.counts[at][inverse]
        tokens = self.tokens[expand(self.begins[at][inverse], counts)]
        return tokens, np.append(0, np.cumsum(counts))[words.first]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _learn(self, keys, at, new, words, example) -> None:
        tokens, counts = self.encode(words.data, words.starts[example], words.ends[example])
        if len(self.keys) + len(new) > self.limit:
            old = np.sort(at[at >= 0])
            self.tokens = self.tokens[expand(self.begins[old], self.counts[old])]
            self.keys, self.counts = self.keys[old], self.counts[old]
            self.begins = np.cumsum(self.counts) - self.counts
        begins = len(self.tokens) + np.cumsum(counts) - counts
        every = np.concatenate([self.keys, keys[new]])
        order = np.argsort(every)
        self.keys = every[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.uint16)])


def one_by_one(encode: Callable[[str], list[int]]) -> Callable:
    """Make an encoder of single strings one that ``WordTokens`` takes."""
    def run(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        view = memoryview(data)
        made = [encode(str(view[a:b], "utf-8")) for a, b in zip(starts.tolist(), ends.tolist())]
        counts = np.fromiter(map(len, made), np.int64, len(made))
        return np.fromiter(chain.from_iterable(made), np.int64, counts.sum()), counts

    return run
