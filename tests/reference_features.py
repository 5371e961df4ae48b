"""Plain-Python statement of the recommender's features, for tests only."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

SEPARATOR = re.compile(r"[ \t\n\x0b\f\r]")


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str, n: int = 1024) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def text_of(title, description):
    return " ".join(p for p in (title, description) if p is not None).lower()


def tokens_of(text: str) -> list[str]:
    parts = SEPARATOR.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def vectors(rows, stop_words, n: int = 1024):
    """rows: (_id, title, description, category) -> ({_id: {bucket: weight}}, idf, meta)."""
    stop = {w.lower() for w in stop_words}
    corpus = {}
    for _id, title, description, category in rows:
        text = text_of(title, description)
        if SEPARATOR.sub("", text) == "":
            continue
        kept = [t for t in tokens_of(text) if t.lower() not in stop]
        corpus[_id] = (category, Counter(bucket(t, n) for t in kept))
    df = Counter()
    for _, tf in corpus.values():
        df.update(tf.keys())
    big_n = len(corpus)
    idf = {b: math.log((big_n + 1) / (df.get(b, 0) + 1)) for b in range(n)}
    out = {}
    for _id, (_, tf) in corpus.items():
        raw = {b: c * idf[b] for b, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[_id] = {b: v / norm for b, v in raw.items() if v != 0} if norm > 0 else {}
    return out, idf, df, {k: v[0] for k, v in corpus.items()}


def pairs(vecs, categories, threshold=0.395):
    by_cat = defaultdict(list)
    for _id, v in vecs.items():
        if v and categories[_id] is not None:
            by_cat[categories[_id]].append(_id)
    out = {}
    for ids in by_cat.values():
        for a in ids:
            va = vecs[a]
            for b in ids:
                if a == b:
                    continue
                vb = vecs[b]
                s = round(sum(w * vb.get(k, 0.0) for k, w in va.items()), 9)
                if s > threshold:
                    out[(a, b)] = s
    return out
