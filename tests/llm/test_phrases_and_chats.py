"""Phrase mining, chat formatting and hard negatives against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursefold.llm import chat_format, collocations, hard_negatives, queries, vector_blocks
from tests.conftest import tables


def best_phrases(rows, least, first):
    """The contract of ``collocations.mine``, over all phrases in memory."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            for k in range(1, 5):
                for i in range(len(piece) - k + 1):
                    counts[lang][tuple(piece[i:i + k])] += 1
    out = set()
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        kept = []
        for p, a in phrases.items():
            if not longer[p] or 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, x, y, words[lang], -s)
                for i, (s, a, p, x, y) in enumerate(sorted(kept)[:first])}
    return out


@pytest.mark.parametrize("budget", [1 << 20, 40])
def test_phrases(spark, monkeypatch, budget):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", budget)
    docs = spark.read.parquet(tables("odd") + "/documents.parquet").withColumn("word", F.lit("kept"))
    made = [("In fact, in FACT in fact\tin fact " * 40, None), ("ß ẞ İ one\rtwo " * 50, "x"), (None, "x"), ("", "y")]
    docs = docs.select("text", "lang", "word").unionByName(
        spark.createDataFrame([(*r, "w") for r in made], "text string, lang string, word string"))
    got = [tuple(r) for r in collocations.mine(docs, 8, 300).collect()]
    assert set(got) == best_phrases([(r["text"], r["lang"]) for r in docs.collect()], 8, 300)
    assert len(got) == len(set(got)) > 500


def test_phrases_of_nothing(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine(empty).collect() == []


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_read_back(spark):
    # all of these turns are made up for the test, mostly of marks and pieces of marks
    rng = random.Random(1)
    pieces = ["[INST]", "[/INST]", "</s>", "[\\INST]", "<\\\\/s>", "[", "<", "\\", "/s>", "INST]", "a", "\n", "$1", "🙂"]
    rows = [(c, rng.choice([None, t]), rng.choice(["user", "assistant", "x[/INST]", None]),
             rng.choice([None, "".join(rng.choices(pieces, k=rng.randint(0, 6)))]), "x")
            for c in [None, *range(500)] for t in range(rng.randint(1, 5))]
    rows += rows[:50]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = defaultdict(list)
    for c, t, r, x, _ in rows:
        found[c].append((t is not None, t or 0, r or "", x or ""))
    expected = {}
    for c, said in found.items():
        trained = "".join(x for _, _, r, x in sorted(said) if r == "assistant")
        expected[c] = (len(said), sha("".join(f"{r}\n{x}\n" for _, _, r, x in sorted(said))), len(trained), sha(trained))
    got = {r["conv_id"]: tuple(r)[1:5] for r in queries.conversation_digests(turns).collect()}
    assert got == expected
    assert queries.conversation_digests(turns.limit(0)).collect() == []


def test_only_marks_are_escaped(spark):
    # made up for the test
    turns = spark.createDataFrame([(1, 0, "user", "a [b] \\ </p>"), (1, 1, "assistant", "see </s>")],
                                  "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(turns).first()
    assert made["formatted"] == "[INST]user[/INST]a [b] \\ </p></s>[INST]assistant[/INST]see <\\/s></s>"
    (start, end), = made["loss"]
    assert made["formatted"][start:end] == "see <\\/s>"
    broken = spark.createDataFrame([("[INST]user[/INST]a[INST]</s>",), ("user[/INST]a</s>",), ("[INST]user[/INST]a",)], "t string")
    assert broken.filter(chat_format.read_turns(F.col("t")).isNotNull()).count() == 0


def hard(rows):
    rows = [(i, np.floor(256 * np.array(v, float)), label) for i, v, label in rows]
    ids, labels = (np.array([r[c] for r in rows]) for c in (0, 2))
    vectors, out = np.stack([r[1] for r in rows]), set()
    for i, (anchor, v, label) in enumerate(rows):
        if anchor % 100 == 0:
            s = (vectors @ v).astype(int)
            order = [j for j in np.lexsort((ids, -s)) if j != i]
            for p in [j for j in order if labels[j] == label][:5]:
                fit = [j for j in order if labels[j] != label and 30 * s[p] <= 100 * s[j] <= 90 * s[p]][:10]
                out |= {(int(anchor), int(ids[p]), r + 1, int(ids[j]), int(s[p]), int(s[j])) for r, j in enumerate(fit)}
    return out


@pytest.mark.parametrize("block", [8192, 90])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(vector_blocks, "VECTOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", block)
    stored = spark.read.parquet(tables("odd") + "/embeddings.parquet").select("vec_id", "embedding", "label")
    rng = np.random.default_rng(2)
    near = [(1000 + i, [float(x) for x in np.round(rng.normal([2, 1, 0], 0.3), 1)], int(i % 3)) for i in range(400)]
    odd = [(2000, None, 1), (2001, [0.1, None, 0.2], 1), (2002, [float("nan")], 1), (2003, [0.5], 1),
           (2100, [0.5, 0.5], None), (None, [0.5, 0.5], 1)]
    made = spark.createDataFrame(near + odd, "vec_id long, embedding array<float>, label int")
    for frame in (stored, made):
        rows = frame.withColumn("score", F.lit("kept"))
        got = [tuple(r) for r in hard_negatives.mine(rows, F.col("vec_id") % 100 == 0).collect()]
        width = 64 if frame is stored else 3
        usable = [(r["vec_id"], [*r["embedding"], *[0.0] * (width - len(r["embedding"]))], r["label"]) for r in frame.collect()
                  if None not in (r["vec_id"], r["embedding"], r["label"]) and all(
                      x is not None and np.isfinite(x) for x in r["embedding"])]
        assert len(got) == len(set(got)) > 100 and set(got) == hard(usable)
    assert hard_negatives.mine(made.limit(0), F.lit(True)).collect() == []


def test_far_leaves_are_not_read():
    rng = np.random.default_rng(4)
    v = np.floor(rng.normal(0, 3, (6400, 4)) + 100 * rng.integers(-9, 9, (6400, 1)))
    table = {"v": v, "id": np.arange(6400)}
    leaves = hard_negatives.Leaves.__new__(hard_negatives.Leaves)
    order = hard_negatives.tile_order(table["v"])
    starts = np.arange(0, 6400, hard_negatives.LEAF)
    leaves.low, leaves.high = (f.reduceat(v[order], starts) for f in (np.minimum, np.maximum))
    low, high = leaves.bounds(v[:50])
    scores = (v[:50] @ v[order].T).reshape(50, 100, 64)
    assert (low <= scores.min(2)).all() and (high >= scores.max(2)).all()
    assert (high < np.sort(scores.reshape(50, -1), 1)[:, -10:-9]).mean() > 0.5
