"""Encoding and decoding with a word-end byte-pair vocabulary.

A word's merges are found with a segment tree over the ranks of its adjacent
pairs. The root holds the leftmost pair of the lowest rank; a merge changes at
most three leaves, each followed by one path to the root. The trees of many
words are worked on together, one array row each.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from coursefold.llm.rows import add_columns
from coursefold.llm.word_hashes import WordHasher, distinct, expand
from coursefold.llm.word_tokens import WordTokens

_NONE = np.int64(1) << 62
_WIDE_SPACE = regex.compile("[\x85\xa0  -     　]")
_LETTER, _DIGIT, _SIGN, _OTHER = range(4)
_KINDS = np.array([_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN
                   for b in range(128)] + [_OTHER] * 128)
_KINDS[ord("'")], _KINDS[0xC3] = _OTHER, _LETTER
#: Tree leaves worked on at once.
_CELLS = 1 << 17


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Merges:
    """The merges of a vocabulary: pairs of symbols, their ranks and what they become."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, merged: np.ndarray):
        pairs = left << 20 | right
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], _NONE), np.append(ranks[order], 0)
        self.merged = np.zeros(ranks.max() + 1, np.int64)
        self.merged[ranks] = merged

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int):
        """Leaf values: rank and place in one number, so that the least is also leftmost."""
        key = left << 20 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.ranks[at] * width + place, _NONE)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to each piece, lowest rank first, leftmost first.

        ``symbols`` holds the pieces on end, ``sizes`` their lengths; so does the result.
        """
        begins = np.cumsum(sizes) - sizes
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        order, made, counts = [], [], []
        for width in distinct(widths).tolist():
            group = np.flatnonzero(widths == width)
            step = max(1, _CELLS // width)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                ids, n = self._merge_rows(symbols[expand(begins[part], sizes[part])],
                                          sizes[part], width)
                order.append(part)
                made.append(ids)
                counts.append(n)
        if not order:
            return symbols, sizes
        counts = np.concatenate(counts)
        back = np.argsort(np.concatenate(order))
        begins = np.cumsum(counts) - counts
        return np.concatenate(made)[expand(begins[back], counts[back])], counts[back]

    def _merge_rows(self, symbols, sizes, width):
        n = len(sizes)
        ids = np.full((n, width + 1), -1, np.int64)
        filled = np.arange(width + 1) < sizes[:, None]
        ids[filled] = symbols
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[:, width] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        real = filled[:, 1:]
        places = np.broadcast_to(np.arange(width), real.shape)[real]
        tree[:, width:][real] = self._rank(ids[:, :-1][real], ids[:, 1:][real], places, width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                                  tree[:, 2 * level + 1:4 * level:2])
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best % width
            gone = after[rows, at]
            follow, lead = after[rows, gone], before[rows, at]
            new = self.merged[best // width]
            ids[rows, at] = new
            ids[rows, gone] = -1
            after[rows, at] = follow
            before[rows, follow] = at
            self._set(tree, rows, gone, np.full(len(rows), _NONE), width)
            self._set(tree, rows, at, self._rank(new, ids[rows, follow], at, width), width)
            some = lead >= 0
            self._set(tree, rows[some], lead[some],
                      self._rank(ids[rows[some], lead[some]], new[some], lead[some], width), width)
            rows = rows[tree[rows, 1] < _NONE]
        left = ids >= 0
        return ids[left], left.sum(1)

    @staticmethod
    def _set(tree, rows, leaf, value, width) -> None:
        """Set one leaf of each row and renew the path from it to the root."""
        node = leaf + width
        tree[rows, node] = value
        while width > 1:
            width //= 2
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value


class WordBpe:
    """A tokenizer read from its JSON file: lower case, no white space, word-end suffix.

    Encodes like the file's own library, special tokens in a text included.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, splitter = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or splitter["type"] != "Split":
            raise ValueError(f"{path} does not hold a byte-pair vocabulary with word ends")
        vocab = model["vocab"]
        self.pieces = regex.compile(splitter["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.last = np.array([vocab[letters[b] + suffix] for b in range(256)])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.merges = Merges(left, right, np.arange(len(merges)),
                             np.array([vocab[a + b] for a, b in merges], np.int64))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = np.empty(max([*vocab.values(), *special.values()]) + 1, object)
        for token, i in (vocab | special).items():
            self.strings[i] = token.encode()
        # a lone surrogate, which no text can hold, stands for each special token
        self.marks = {t: chr(0xDC80 + k) for k, t in enumerate(special)}
        self.special = {chr(0xDC80 + k).encode("utf-8", "surrogatepass"): i
                        for k, i in enumerate(special.values())}
        self.known = WordTokens(self.encode_words)
        self.hasher = WordHasher()

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Tokens of words in normal form, runs without white space, on end, and their numbers."""
        sizes = ends - starts
        begins = np.cumsum(sizes) - sizes
        raw = data[expand(starts, sizes)]
        kind = _KINDS[raw]
        # after the lead byte 0xC3 come letters, but for the signs of product and quotient
        latin = np.append(False, raw[:-1] == 0xC3) & (raw >= 0x80) & (raw != 0x97) & (raw != 0xB7)
        kind[latin] = _LETTER
        begin = np.append(True, kind[1:] != kind[:-1])[:len(raw)] | (kind == _DIGIT)
        begin[begins] = True
        symbols, kept = self.inner[raw], np.ones(len(raw), bool)
        # the pattern splits the words that hold anything else
        for i in np.flatnonzero(np.logical_or.reduceat(kind == _OTHER, begins)).tolist():
            at, end = int(begins[i]), int(begins[i] + sizes[i])
            word = raw[at:end].tobytes()
            begin[at + 1:end] = False
            if word in self.special:
                kept[at + 1:end] = False
                continue
            for piece in self.pieces.findall(word.decode("utf-8", "surrogatepass")):
                begin[at] = True
                at += len(piece.encode("utf-8", "surrogatepass"))
        last = np.append(begin[1:], True)
        symbols[last] = self.last[raw[last]]
        for i in np.flatnonzero(~kept[np.minimum(begins + 1, len(raw) - 1)] & (sizes > 1)).tolist():
            symbols[begins[i]] = self.special[raw[begins[i]:begins[i] + sizes[i]].tobytes()]
        pieces = np.flatnonzero(begin)
        owner = np.repeat(np.arange(len(sizes)), sizes)[pieces]
        tokens, counts = self.merges.merge(symbols[kept], np.add.reduceat(kept.astype(np.int64), pieces))
        return tokens, np.bincount(owner, counts, len(sizes)).astype(np.int64)

    def normal_form(self, text: str) -> bytes:
        """Composed, lower-cased text with special tokens set apart as marks."""
        if "<|" in text:
            for token, mark in self.marks.items():
                text = text.replace(token, f" {mark} ")
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            text = _WIDE_SPACE.sub(" ", text).replace("Σ", "σ")
        return text.lower().encode("utf-8", "surrogatepass")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        normal = pa.array([self.normal_form(t or "") for t in texts.to_pylist()], pa.large_binary())
        tokens, first = self.known(self.hasher(normal))
        return [tokens[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the tokens, word ends and special tokens included, with a space between."""
        return b" ".join(self.strings[ids].tolist())


_LOADED: dict[str, WordBpe] = {}


def loaded(path: str) -> WordBpe:
    """The tokenizer of a file, read once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row.

    ``tokenizer`` is a file that every executor can read. A null or empty
    text has no tokens. Other columns stay; one named ``token_ids`` is replaced.
    """
    return add_columns(docs, text, lambda t: {"token_ids": loaded(tokenizer).encode(t)},
                       "token_ids array<int>")


def decode_ids(rows: DataFrame, tokenizer: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the token ids stand for; null ids give an empty text."""
    from pyspark.sql import functions as F

    @F.pandas_udf("string")
    def decode(column):
        bpe = loaded(tokenizer)
        return column.map(lambda x: "" if x is None or not len(x) else bpe.decode(x).decode())

    return rows.withColumn("decoded", decode(token_ids))


def digest_round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add the number of tokens and SHA-256 digests of the ids and of the decoded text.

    Ids are digested as little-endian unsigned 32-bit integers. Ids and texts
    never leave the task, so the result stays small.
    """
    def compute(texts):
        bpe = loaded(tokenizer)
        ids = bpe.encode(texts)
        return {"n_tokens": [len(x) for x in ids],
                "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]}

    return add_columns(docs, text, compute,
                       "n_tokens long, ids_sha256 string, decoded_sha256 string")
