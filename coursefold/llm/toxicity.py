"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their stems. The linear weights say how a
term alone speaks for toxicity; the factors add what pairs of terms say
together, such as an insult beside the mention of a group, which no sum of
single weights can express.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coursefold.llm.rows import add_columns, keep_rows, map_rows
from coursefold.llm.word_hashes import WordHasher, distinct

#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
_SLOTS = 1 << 20
#: ASCII bytes other than letters and digits end a word here, so "fool!" is "fool".
_PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_STEMS = (4, 5, 6)


@dataclass
class FactorizationMachine:
    """``sigmoid(bias + sum of weights + sum over pairs of factor products)`` of a text's terms."""

    place: np.ndarray     # hash slot -> row of the arrays below, 0 for terms that are not used
    value: np.ndarray     # how much a term counts; 0 for row 0
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Log odds of ``n`` texts, given term rows and the text each belongs to."""
        x = self.value[rows]
        out = self.bias + np.bincount(text, self.weight[rows] * x, n)
        for v in self.factors.T:
            vx = v[rows] * x
            out += 0.5 * (np.bincount(text, vx, n) ** 2 - np.bincount(text, vx * vx, n))
        return out


def distinct_terms(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """``(slot, text)`` for every different term of every text, in order of texts."""
    words = hasher(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    keys = (owner << np.uint64(20)) | (words.hashes >> np.uint64(44))
    keys = distinct(keys.ravel())
    return (keys & np.uint64(_SLOTS - 1)).astype(np.int64), (keys >> np.uint64(20)).astype(np.int64)


def term_hasher() -> WordHasher:
    return WordHasher(_PUNCTUATION, fold=True, stems=_STEMS)


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> FactorizationMachine:
    """Fit a model on rows with a text and a label 0 or 1; other labels are left out.

    The rows' term slots are gathered on the driver, where the model is
    trained, so give a bounded number of rows, as ``training_rows`` does.
    Without rows of both labels the model gives every text the share of
    label 1 (0.5 without any row).
    """
    hasher = None

    def slots(part):
        nonlocal hasher
        hasher = hasher or term_hasher()
        terms, owner = distinct_terms(part.column(text), hasher)
        cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
        packed = [terms[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([part.column(label).cast(pa.int32()),
                                           pa.array(packed, pa.binary())], ["label", "slots"])

    rows = map_rows(labelled.filter(F.col(label).isin(0, 1)).select(label, text),
                    text, slots, "label int, slots binary").toArrow()
    y = rows["label"].to_numpy().astype(float)
    terms = [np.frombuffer(x, np.uint32) for x in rows["slots"].to_pylist()]
    order = sorted(range(len(y)), key=lambda i: (y[i], len(terms[i]), hashlib.blake2b(terms[i]).digest()))
    return train(y[order], [terms[i] for i in order])


def train(y: np.ndarray, terms: list[np.ndarray], size: int = 8, rounds: int = 20,
          seed: int = 7) -> FactorizationMachine:
    """Select the terms that set the labels apart, then learn weights and factors by Adam."""
    n, ones = len(y), y.sum()
    prior = (ones + 0.5) / (n + 1)
    empty = FactorizationMachine(np.zeros(_SLOTS, np.int32), np.zeros(1),
                                 float(np.log(prior / (1 - prior))), np.zeros(1), np.zeros((1, size)))
    if not 0 < ones < n:
        return empty
    with_1, every = np.zeros(_SLOTS), np.zeros(_SLOTS)
    for label, own in zip(y, terms):  # a text has each of its terms once
        every[own] += 1
        with_1[own] += label
    # a term's value is the log odds that it adds, shrunk for rare terms; it is
    # used if they are at least 1 and far from what chance gives
    chance = every * prior
    far = (with_1 - chance) ** 2 > 12 * np.maximum(chance * (1 - prior), 0.5)
    added = np.abs(np.log((with_1 + prior) / (every - with_1 + 1 - prior)) - empty.bias)
    used = np.flatnonzero(far & (every >= 3) & (added >= 1))
    place = np.zeros(_SLOTS, np.int32)
    place[used] = np.arange(1, len(used) + 1)
    value = np.concatenate([[0.0], np.minimum(added[used], 4) / 4])
    kept = [r[r > 0] for r in (place[own] for own in terms)]
    rows = np.concatenate(kept)
    cuts = np.append(0, np.cumsum([len(r) for r in kept]))
    rng = np.random.default_rng(seed)
    params = [np.array([empty.bias]), np.zeros(len(value)), rng.normal(0, 0.01, (len(value), size))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(rounds):
        shuffled = rng.permutation(n)
        for batch in np.array_split(shuffled, max(1, n // 512)):
            lengths = cuts[batch + 1] - cuts[batch]
            at = np.repeat(cuts[batch] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            r, t = rows[at], np.repeat(np.arange(len(batch)), lengths)
            model = FactorizationMachine(place, value, params[0][0], params[1], params[2])
            error = 1 / (1 + np.exp(-model.margins(r, t, len(batch)))) - y[batch]
            x, e = value[r], error[t]
            vx = params[2][r] * x[:, None]
            sums = np.stack([np.bincount(t, c, len(batch)) for c in vx.T], 1)
            pull = (e * x)[:, None] * (sums[t] - vx)
            grads = [np.array([error.sum()]), np.bincount(r, e * x, len(value)),
                     np.stack([np.bincount(r, c, len(value)) for c in pull.T], 1)]
            step += 1
            for k, grad in enumerate(grads):
                grad = grad / len(batch) + (1e-5 * params[k] if k else 0)
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.99 * second[k] + 0.01 * grad ** 2
                params[k] = params[k] - 0.05 * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(place, value, float(params[0][0]), params[1], params[2])


def training_rows(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id",
                  text: str = "text", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their label, for up to ``max_rows`` labelled rows, drawn by a hash of the key."""
    drawn = (labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).alias("label"))
             .orderBy(F.xxhash64(key), key, "label").limit(max_rows))
    # at most max_rows pairs of numbers, so they fit every executor
    return docs.select(key, text).join(F.broadcast(drawn), key).select("label", text)


class Scorer:
    """Scores arrays of texts in a task, with the model sent once to each executor."""

    def __init__(self, shared):
        self.shared, self.hasher = shared, None

    def __call__(self, texts: pa.Array) -> np.ndarray:
        self.hasher = self.hasher or term_hasher()
        model = self.shared.value
        slot, text = distinct_terms(texts, self.hasher)
        rows = model.place[slot]
        return 1 / (1 + np.exp(-model.margins(rows[rows > 0], text[rows > 0], len(texts)).clip(-500, 500)))


def score_texts(docs: DataFrame, model: FactorizationMachine, text: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Every row stays, whatever its other columns hold. A null, empty or
    wordless text gets the score of a text without known terms. Equal texts
    get equal scores. Columns of the two names are replaced.
    """
    scorer = Scorer(docs.sparkSession.sparkContext.broadcast(model))

    def compute(texts):
        score = scorer(texts)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return add_columns(docs, text, compute, "score double, predicted int")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``, with their columns as they are."""
    scorer = Scorer(docs.sparkSession.sparkContext.broadcast(model))
    return keep_rows(docs, text, lambda texts: scorer(texts) < threshold)
