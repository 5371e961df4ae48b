"""Token ids of a byte-level byte-pair vocabulary for whole texts."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import tiktoken

from coursefold.llm.word_bpe import byte_letters
from coursefold.llm.word_hashes import WordHasher, expand
from coursefold.llm.word_tokens import WordTokens, one_by_one

#: How byte-level vocabularies of this family split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WIDE_SPACE = re.compile("[\x85\xa0  -     　]")


class ByteBpe:
    """A tokenizer read from its JSON file, whose ids are in order of the merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        codes = {letter: b for b, letter in byte_letters().items()}
        ranks = {bytes(codes[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        if any(spec["model"]["vocab"][a + b] != 256 + k for k, (a, b) in enumerate(merges)):
            raise ValueError(f"the ids of {path} are not in order of its merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.special = set(special)
        self.bytes_of = np.zeros(1 + max([*ranks.values(), *special.values()]), np.int64)
        for token, i in ranks.items():
            self.bytes_of[i] = len(token)
        self.known = WordTokens(self.encode_words)
        # a word takes the white space before it along, so words never share a token
        self.hasher = WordHasher(attach=True)

    def _encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special=self.special)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Tokens of words, each with the white space before it, on end, and their numbers.

        Words that begin with white space and end without are encoded in one
        call as one text; the tokens' lengths tell where each word ends.
        """
        last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
        plain = ~self.hasher.is_word[data[starts]] & self.hasher.is_word[last]
        plain &= (last < 0x80) | (before >= 0xC3)
        sizes = np.where(plain, ends - starts, 0)
        joined = data[expand(starts, sizes)].tobytes()
        if b"<|" in joined:
            plain[:], sizes[:], joined = False, 0, b""
        tokens = np.array(self.encoding.encode_ordinary(joined.decode()), np.int64)
        cuts = np.searchsorted(np.cumsum(self.bytes_of[tokens]), np.cumsum(sizes), "right")
        counts = np.diff(cuts, prepend=0)
        rest = np.flatnonzero(~plain)
        if not len(rest):
            return tokens, counts
        others, numbers = one_by_one(self._encode)(data, starts[rest], ends[rest])
        begins = cuts - counts
        begins[rest] = len(tokens) + np.cumsum(numbers) - numbers
        counts[rest] = numbers
        return np.concatenate([tokens, others])[expand(begins, counts)], counts

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text, special tokens in it included; a null text has none."""
        tokens, first = self.known(self.hasher(texts))
        out = [tokens[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]
        # a run of white space that is not all ASCII may be one token across words
        wide = pa.compute.match_substring_regex(texts, _WIDE_SPACE.pattern)
        for i in np.flatnonzero(wide.fill_null(False).to_numpy(zero_copy_only=False)).tolist():
            out[i] = np.array(self._encode(texts[i].as_py()), np.int64)
        return out


_LOADED: dict[str, ByteBpe] = {}


def loaded(path: str) -> ByteBpe:
    """The tokenizer of a file, read once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = ByteBpe(path)
    return _LOADED[path]
