"""Quality rules: plain counts, and how a public vocabulary takes a text.

Ordinary prose costs a vocabulary a steady number of characters per token,
hardly ever falls back to single bytes, and uses many different tokens. Junk
leaves at least one of these bands, which differ from script to script.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from coursefold.llm.rows import add_columns
from coursefold.llm.word_bpe import Merges
from coursefold.llm.word_hashes import WordHasher, Words, expand, order_of, windows
from coursefold.llm.word_tokens import WordTokens, one_by_one

#: Lead bytes in UTF-8 of each script's letters.
SCRIPTS = {
    "latin": [*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)],
    "greek_cyrillic": [*range(0xCD, 0xD4)],
    "near_east": [*range(0xD6, 0xDE)],
    "south_asia": [0xE0, 0xE1],
    "east_asia": [*range(0xE3, 0xEE)],
}
#: For each script: fewest and most characters per token, most tokens that are
#: single bytes (share), fewest bits of token entropy in a text of 100 tokens or more.
BANDS = {
    "latin": (1.25, 12.0, 0.10, 3.5),
    "greek_cyrillic": (0.9, 12.0, 0.25, 3.5),
    "near_east": (0.6, 12.0, 0.60, 3.0),
    "south_asia": (0.25, 12.0, 0.98, 2.5),
    "east_asia": (0.25, 8.0, 0.90, 2.5),
    "other": (0.25, 12.0, 0.98, 2.0),
}
SYMBOLS = b"#*$%&|<>"
WORD_START = "\u2581"
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "chars_per_token double, byte_share double, token_entropy double, script string, "
          "base_failed boolean, kept boolean")


class Fertility:
    """Measures texts with the SentencePiece vocabulary of a file."""

    def __init__(self, path: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.pieces.get_piece_size()
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(size)])
        ids = {self.pieces.id_to_piece(i): i for i in range(size) if not (
            self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))}
        # this kind of vocabulary merges any two pieces that make a third, best score first
        made = sorted((p for p in ids if len(p) > 1), key=lambda p: -self.pieces.get_score(ids[p]))
        merges = np.array([(ids[p[:k]], ids[p[k:]], rank, ids[p]) for rank, p in enumerate(made)
                           for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids])
        self.merges = Merges(*merges.T)
        self.letters = np.zeros(0x110000, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.known = WordTokens(self.encode_words)
        self.hasher = WordHasher()

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Tokens of words on end, each with the mark of a word's start, and their numbers."""
        raw = data[expand(starts, ends - starts)]
        letters = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.cumsum(ends - starts) - (ends - starts)
        sizes = 1 + np.add.reduceat((raw & 0xC0 != 0x80).astype(np.int64), begins)
        first = np.cumsum(sizes) - sizes
        symbols = np.full(sizes.sum(), self.letters[ord(WORD_START)], np.int64)
        inner = np.ones(len(symbols), bool)
        inner[first] = False
        symbols[inner] = self.letters[letters]
        strange = np.logical_or.reduceat(symbols == 0, first)
        tokens, counts = self.merges.merge(symbols[np.repeat(~strange, sizes)], sizes[~strange])
        # words with letters outside the vocabulary fall back to bytes
        rest = np.flatnonzero(strange)
        if not len(rest):
            return tokens, counts
        others, numbers = one_by_one(self.pieces.encode)(data, starts[rest], ends[rest])
        every = np.concatenate([counts, numbers])
        back = np.argsort(np.concatenate([np.flatnonzero(~strange), rest]))
        at = np.cumsum(every) - every
        return np.concatenate([tokens, others])[expand(at[back], every[back])], every[back]

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = self.hasher(texts)
        n = len(texts)
        n_words = np.diff(words.first)
        begins = words.offsets
        # code points are bytes other than continuations; words hold all but white space
        solid = (words.data & 0xC0 != 0x80) & self.hasher.is_word[words.data]
        chars = per_text(solid, begins)
        tokens, first = self.known(words)
        n_tokens = np.diff(first)
        owner = np.repeat(np.arange(n), n_tokens)
        script = np.stack([per_text(np.isin(np.arange(256), lead)[words.data], begins)
                           for lead in SCRIPTS.values()])
        names = np.array([*SCRIPTS, "other"])
        top = np.where(script.max(0) > 0, script.argmax(0), len(SCRIPTS))
        low, high, most_bytes, least_bits = np.array([BANDS[s] for s in names])[top].T
        fertility = chars / np.maximum(n_tokens, 1)
        byte_share = np.bincount(owner, self.is_byte[tokens], n) / np.maximum(n_tokens, 1)
        entropy = token_entropy(owner, tokens.astype(np.int64), n_tokens)
        repeated = repeated_words(words)
        failed = (n_words < 50) | (100 * repeated > 50 * n_words)
        usual = (fertility >= low) & (fertility <= high) & (byte_share <= most_bytes) & (
            (entropy >= least_bits) | (n_tokens < 100))
        return {"n_words": n_words, "word_chars": chars,
                "n_symbols": per_text(np.isin(np.arange(256), list(SYMBOLS))[words.data], begins),
                "n_dup_lines": [duplicate_lines(words.data[a:b].tobytes())
                                for a, b in zip(begins.tolist(), begins[1:].tolist())],
                "n_repeat_words": repeated, "chars_per_token": fertility, "byte_share": byte_share,
                "token_entropy": entropy, "script": names[top], "base_failed": failed,
                "kept": ~failed & usual}


def per_text(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many flags are set between one beginning and the next."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[begins])


def token_entropy(owner: np.ndarray, tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Bits of entropy of each text's own distribution of tokens."""
    keys = np.sort(owner << 32 | tokens)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    counts = np.diff(np.append(starts, len(keys)))
    text = keys[starts] >> 32
    share = counts / n_tokens[text]
    return np.bincount(text, -share * np.log2(share), len(n_tokens))


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text inside a run of ``size`` words that the text holds twice or more."""
    runs, starts = windows(words.hashes[0], words.first, size)
    n_words = np.diff(words.first)
    runs_of = np.diff(starts)
    owner = np.repeat(np.arange(len(n_words)), runs_of)
    own = runs ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = order_of(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    twice &= (n_words >= size)[owner]
    at = np.flatnonzero(twice)
    place = words.first[owner[at]] + at - starts[owner[at]]
    inside = np.zeros(len(words.starts) + size, bool)
    for k in range(size):
        inside[place + k] = True
    return per_text(inside[:len(words.starts)], words.first)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


_LOADED: dict[str, Fertility] = {}


def loaded(path: str) -> Fertility:
    """The measures of a vocabulary file, read once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = Fertility(path)
    return _LOADED[path]


def judge_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add the counts, the vocabulary's measures and the verdict ``kept`` to every row.

    A null, empty or wordless text has no words, fails the plain rules and is
    not kept. ``vocabulary`` is a file that every executor can read. Columns
    of the same names are replaced; the others stay.
    """
    return add_columns(docs, text, lambda texts: loaded(vocabulary).measure(texts), FIELDS)
