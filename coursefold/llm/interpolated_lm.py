"""Word bigram model with deleted interpolation, counted and applied at corpus scale.

The probability of a word mixes its relative frequency after the word before
it, its relative frequency anywhere, and an even share for words never seen.
How much each counts depends on how often the word before was seen; the
weights are learned by expectation-maximisation on documents whose own counts
are taken out of the counts first.

The corpus is read as blocks of documents. A block asks for the counts of
each of its different words and pairs once, however often they occur, so a
word that is everywhere costs one row for each block. Counts are summed for
slices of the hash range, and each slice answers the blocks that asked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

import coursefold
from coursefold.llm.rows import parts
from coursefold.llm.word_hashes import WordHasher, distinct, mix, places
from coursefold.session import cut_lineage, ship_package

BLOCK_BYTES = 8 << 20
#: Different words and pairs in a slice of the hash range, about.
SLICE_KEYS = 400_000
_END = np.uint64(0x5851F42D4C957F2D)
_START = np.uint64(0x14057B7EF767814F)


def tokens_of(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end token, and where each text begins."""
    words = hasher(texts)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END)
    is_word = np.ones(len(tokens), bool)
    is_word[first[1:] - 1] = False
    tokens[is_word] = words.hashes[0]
    return tokens, first


def pairs_of(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's context, the token before it or the start of the text, and their pair."""
    context = np.roll(tokens, 1)
    context[first[:-1]] = _START
    return context, mix(context * np.uint64(0x9E3779B97F4A7C15) + tokens)


@dataclass
class Mixture:
    """Weights of pair, word and even share, for each class of context frequency."""

    weights: np.ndarray   # (classes, 3)
    total: int            # training tokens
    distinct: int         # different training tokens

    def log10(self, pair, context, word) -> np.ndarray:
        """Log probability of tokens, from the counts of pair, context and word."""
        w = self.weights[context_class(context)]
        parts = estimates(pair, context, word, self.total, self.distinct)
        return np.log10(sum(w[:, k] * p for k, p in enumerate(parts)))


def context_class(count: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, then one class for each doubling of the count."""
    return np.minimum(np.frexp(count)[1], CLASSES - 1)


CLASSES = 24


def estimates(pair, context, word, total: int, distinct_words: int):
    return (pair / np.maximum(context, 1), word / max(total, 1),
            np.full(len(word), 1 / (distinct_words + 1)))


def learn_weights(histograms: list, rounds: int = 40) -> np.ndarray:
    """Expectation-maximisation: ``(class, three estimates, occurrences)`` to weights by class."""
    weights = np.tile([0.3, 0.6, 0.1], (CLASSES, 1))
    weights[0] = [0.0, 0.9, 0.1]
    if not len(histograms):
        return weights
    kind, p, n = histograms
    for _ in range(rounds):
        shares = weights[kind] * p
        shares *= (n / shares.sum(1))[:, None]
        # two made-up tokens keep the weights of rare classes near the start
        sums = np.stack([np.bincount(kind, s, CLASSES) for s in shares.T], 1)
        sums += 2 * np.array([0.3, 0.6, 0.1])
        sums[0, 0] = 0
        weights = sums / sums.sum(1)[:, None]
    return weights


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of ascending hashes or of counts, each byte position on its own."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(kind).ravel()


def read_blocks(docs: DataFrame, key: str, text: str, held_out: str) -> DataFrame:
    """One row for each block of documents, with their keys, flags and compressed texts."""
    kind = docs.schema[key].dataType.simpleString()

    def make(batches):
        for batch in batches:
            for part in parts(batch, text, BLOCK_BYTES):
                texts = part.column(text).cast(pa.large_string()).fill_null("")
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, pa.schema([("t", pa.large_string())]),
                                       options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(pa.RecordBatch.from_arrays([texts], ["t"]))
                flags = part.column(held_out).fill_null(False)
                body = sink.getvalue().to_pybytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(key).to_pylist()],
                                                pa.list_(part.column(key).type)),
                     pa.array([flags.to_pylist()]), pa.array([body], pa.binary())],
                    ["keys", "held_out", "texts"])

    blocks = docs.select(key, text, held_out).mapInArrow(
        make, f"keys array<{kind}>, held_out array<boolean>, texts binary")
    # the blocks and their numbers are written once and only read from then on
    return cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()))


class _Block:
    """A block's tokens, and its different words and pairs in ascending order of hash."""

    def __init__(self, row: dict, hasher: WordHasher):
        texts = pa.ipc.open_stream(row["texts"]).read_all()["t"].combine_chunks()
        self.tokens, self.first = tokens_of(texts, hasher)
        self.context, self.pairs = pairs_of(self.tokens, self.first)
        self.held_out = np.array(row["held_out"], bool)
        # the start of a text is a context too, of as many tokens as there are texts
        self.words, _, self.word_at = places(np.append(self.tokens, _START))
        self.own_pairs, _, self.pair_at = places(self.pairs)
        self.start_at, self.word_at = self.word_at[-1], self.word_at[:-1]
        self.context_at = np.roll(self.word_at, 1)
        self.context_at[self.first[:-1]] = self.start_at

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each different word and each pair occurs in the block's training texts."""
        train = np.repeat(~self.held_out, np.diff(self.first))
        words = np.bincount(self.word_at[train], minlength=len(self.words))
        words[self.start_at] = np.count_nonzero(~self.held_out)
        return words, np.bincount(self.pair_at[train], minlength=len(self.own_pairs))


def _slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def ask_counts(blocks: DataFrame, slices: int) -> DataFrame:
    """What each block asks each slice of the hash range: its keys, and its own training counts."""
    def make(batches):
        hasher = WordHasher(fold=True)
        for batch in batches:
            for row in batch.select(["block", "held_out", "texts"]).to_pylist():
                block = _Block(row, hasher)
                counts = block.training_counts()
                for part, keys in enumerate((block.words, block.own_pairs)):
                    own = counts[part].astype(np.uint32)
                    cuts = np.searchsorted(_slice_of(keys, slices), np.arange(slices + 1))
                    for k in np.flatnonzero(np.diff(cuts)).tolist():
                        a, b = cuts[k], cuts[k + 1]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([2 * k + part]), pa.array([row["block"]]),
                             pa.array([_pack(keys[a:b])]), pa.array([_pack(own[a:b])])],
                            ["slice", "block", "keys", "counts"])

    return blocks.select("block", "held_out", "texts").mapInArrow(
        make, "slice long, block long, keys binary, counts binary")


def answer_counts(asked: DataFrame) -> DataFrame:
    """Corpus counts for every key that a block asked for, and each slice's totals.

    A slice holds the same kind of keys, words if its number is even.
    """
    def make(table: pa.Table) -> pa.Table:
        keys = [_unpack(k, np.uint64) for k in table["keys"].to_pylist()]
        own = [_unpack(c, np.uint32) for c in table["counts"].to_pylist()]
        every = np.concatenate(keys)
        known = distinct(every)
        sums = np.zeros(len(known), np.int64)
        for k, c in zip(keys, own):
            sums[np.searchsorted(known, k)] += c
        answers = [_pack(sums[np.searchsorted(known, k)].astype(np.int64)) for k in keys]
        real = sums[known != _START] if table["slice"][0].as_py() % 2 == 0 else sums[:0]
        totals = [(int(real.sum()), int(np.count_nonzero(real)))] + [(0, 0)] * (len(keys) - 1)
        return pa.table({"slice": table["slice"], "block": table["block"], "answers": answers,
                         "tokens": [t for t, _ in totals], "words": [w for _, w in totals]})

    return asked.groupBy("slice").applyInArrow(
        make, "slice long, block long, answers binary, tokens long, words long")


def _counts(row: dict, hasher: WordHasher):
    """The block, and the corpus counts of each token's pair, context and word."""
    block = _Block(row, hasher)
    order = sorted(row["answers"], key=lambda a: (a["slice"] % 2, a["slice"]))
    counts = np.concatenate([_unpack(a["answers"], np.int64) for a in order])
    words, pairs = counts[:len(block.words)], counts[len(block.words):]
    return block, (pairs[block.pair_at], words[block.context_at], words[block.word_at])


def _without_own(block: _Block, counts):
    """The counts less those of the token's own text, which is how a new text would see them."""
    owner = np.repeat(np.arange(len(block.held_out), dtype=np.uint64), np.diff(block.first))
    out = []
    for keys, count in zip((block.pairs, block.context, block.tokens), counts):
        _, _, at = places(mix(keys + owner * np.uint64(0x9E3779B97F4A7C15)))
        out.append(np.maximum(count - np.bincount(at)[at], 0))
    return out


def gather_weights(joined: DataFrame, total: int, words: int) -> DataFrame:
    """One row ``weights``, learned from the training documents of all blocks; none without any."""
    def make(batches):
        hasher = WordHasher(fold=True)
        for batch in batches:
            for row in batch.drop_columns(["keys"]).to_pylist():
                block, counts = _counts(row, hasher)
                pair, context, word = (c[np.repeat(~block.held_out, np.diff(block.first))]
                                       for c in _without_own(block, counts))
                p = np.stack(estimates(pair, context, word, total, words), 1)
                kind = context_class(context)
                # estimates to about 6 %; the table stays small whatever the block holds
                grid = np.rint(np.log2(np.maximum(p[:, :2], 2.0 ** -40)) * 12).astype(np.int64) + 512
                grid[p[:, :2] == 0] = 0
                cells, n = np.unique((kind << 20) | (grid[:, 0] << 10) | grid[:, 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    def learn(table: pa.Table) -> pa.Table:
        cell, n = table["cell"].to_numpy(), table["n"].to_numpy().astype(float)
        order = np.argsort(cell)
        cell, n = cell[order], n[order]
        grid = np.stack([(cell >> 10) & 1023, cell & 1023], 1)
        p = np.where(grid > 0, 2.0 ** ((grid - 512) / 12), 0)
        even = np.full((len(p), 1), 1 / (words + 1))
        return pa.table({"weights": [learn_weights([cell >> 20, np.concatenate([p, even], 1), n]).tobytes()]})

    return (joined.mapInArrow(make, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
            .groupBy().applyInArrow(learn, "weights binary"))


def score_documents(docs: DataFrame, held_out: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Log10 probability of every document, by counts of those where ``held_out`` is not true.

    Returns for each row ``key, held_out, n_tokens, n_known, train_tokens,
    base_score, score``: tokens are the text's words, A-Z in lower case, and
    one end; known ones occur in training; the base score has word counts
    alone, with one added to each. A null or empty text is its end token.
    Repeated rows are counted and scored each. Other columns are ignored.
    """
    ship_package(docs.sparkSession, coursefold)
    blocks = read_blocks(docs, key, text, held_out)
    size = blocks.agg(F.sum(F.length("texts"))).first()[0] or 0
    # compressed text has about one different pair in five bytes
    slices = 8 + size // (5 * SLICE_KEYS)
    answers = cut_lineage(answer_counts(ask_counts(blocks, slices)))
    total, words = answers.agg(F.sum("tokens"), F.sum("words")).first()
    total, words = total or 0, words or 0
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("slice", "answers")).alias("answers"))
    joined = blocks.join(gathered, "block")
    # one plan learns the weights and applies them, so the blocks are shuffled once for both
    weighted = joined.join(F.broadcast(gather_weights(joined, total, words)), how="left")

    def make(batches):
        hasher = WordHasher(fold=True)
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["keys"]).to_pylist()):
                block, counts = _counts(row, hasher)
                learned = row["weights"]
                model = Mixture(learn_weights([]) if learned is None else np.frombuffer(learned).reshape(CLASSES, 3),
                                total, words)
                first = block.first[:-1]
                word = counts[2]
                base = np.log10((word + 1) / (total + words + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[i].values, pa.array(block.held_out),
                     pa.array(np.diff(block.first)),
                     pa.array(np.add.reduceat((word > 0).astype(np.int64), first)),
                     pa.array(np.full(len(first), total)), pa.array(np.add.reduceat(base, first)),
                     pa.array(np.add.reduceat(model.log10(*counts), first))],
                    [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return weighted.mapInArrow(make, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, "
                                   "train_tokens long, base_score double, score double")
