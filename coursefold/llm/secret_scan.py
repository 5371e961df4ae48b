"""Secrets in texts: known shapes of keys, and literals that sensitive names are given.

Besides three fixed patterns, a light lexer reads assignments of source and
configuration syntax (``name = "literal"``, ``"name": literal``, ``name := a + b``)
as pairs of a name and literals. Names that stand for earlier literals are
followed, so a key that first goes by a harmless name is found where a
sensitive one takes it over.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from coursefold.llm.rows import add_columns

KINDS = ("assign", "access", "hex", "literal")
MASK = "[secret]"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_OPERATOR = re.compile(r":=|=>|[:=]")
_NAME_BEFORE = re.compile(r"""([A-Za-z_][\w.-]*)["'\]]?[ \t]*$""", re.ASCII)
_TERM = re.compile(r"""[ \t]*(?:"([^"\n]*)"|'([^'\n]*)'|([\w+/.~@!#$%^&*-]+=*))[ \t]*""", re.ASCII)
#: How much parts of a name say that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0,
             "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7,
             "private": 0.6, "signing": 0.6, "access": 0.5, "key": 0.6}
#: Secrets that people make up, so their values may be plain words, and endings
#: of names that only tell something about a secret.
MADE_UP = {"password", "passwd", "pwd", "passphrase", "secret"}
ABOUT = set("description error field file help hint id label message name path placeholder policy "
            "prompt rules text title type uri url".split())
LEAST_SCORE = 0.5


def name_score(name: str) -> float:
    """0 to 1: how sensitive the parts of a name are, together; 2 if it holds a made-up secret."""
    parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
    if not MADE_UP.isdisjoint(parts) and parts[-1] not in ABOUT:
        return 2.0
    parts += [a + b for a, b in zip(parts, parts[1:])]
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def variety(value: str) -> float:
    """0 to 1: how many different characters a literal has; 0 if it is short."""
    if len(value) < 8:
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, bits / 3.0)


def literal_score(value: str) -> float:
    """0 to 1: how much a literal looks made by chance rather than written by hand."""
    if " " in value:
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    mixed = 1.0 if re.search("[0-9]", value) and kinds > 1 else 0.4
    return mixed * variety(value)


def is_secret(text: str, start: int, end: int, sensitive: float) -> bool:
    """Whether a literal under a name of the given score is one; in quotes, plain words can be."""
    value = text[start:end]
    if sensitive > 1 and text[start - 1] in "\"'":
        return variety(value) >= LEAST_SCORE
    return min(1.0, sensitive) * literal_score(value) >= LEAST_SCORE


def assigned_literals(text: str) -> dict[tuple[int, int], float]:
    """Places of the literals that sensitive names are given, with the highest ``name_score``.

    A value refers to the earlier values that it is built from instead of
    repeating them, so time and memory grow with the length of the text.
    """
    known: dict[str, int] = {}
    values: list[list[tuple[int, int] | int]] = []
    scores: list[float] = []
    for operator in _OPERATOR.finditer(text):
        # a name is short; what stands before it doesn't matter
        name = _NAME_BEFORE.search(text, max(0, operator.start() - 100), operator.start())
        if not name:
            continue
        terms, at = [], operator.end()
        while term := _TERM.match(text, at):
            group = term.lastindex
            word = term[group]
            if group == 3 and word in known:
                terms.append(known[word])
            elif word:
                terms.append(term.span(group))
            at = term.end()
            if text[at:at + 1] == "+":
                at += 1
            elif text[at - 1:at] != "+" or group == 3:
                break
        if terms:
            known[name[1]] = len(values)
            values.append(terms)
            scores.append(name_score(name[1]))
    found: dict[tuple[int, int], float] = {}
    seen: set[int] = set()
    for i in sorted(filter(scores.__getitem__, range(len(values))), key=lambda i: -scores[i]):
        queue = [i]
        while queue:
            j = queue.pop()
            if j in seen:
                continue
            seen.add(j)
            for term in values[j]:
                if isinstance(term, int):
                    queue.append(term)
                else:
                    found.setdefault(term, scores[i])
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, in order; the end is exclusive.

    A literal that lies within another span is not repeated.
    """
    spans = [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [(a, b, "literal") for (a, b), sensitive in assigned_literals(text).items()
                  if is_secret(text, a, b, sensitive)]
    kept, covered = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1], KINDS.index(s[2]))):
        if kind != "literal" or end > covered:
            kept.append((start, end, kind))
        covered = max(covered, end)
    return sorted(kept, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of ``(start, end, kind)``, to every row.

    A null, empty or clean text has an empty array. Each copy of a text is
    scanned. A column named ``secrets`` is replaced; the others stay.
    """
    def compute(texts: pa.Array) -> dict:
        return {"secrets": [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t or "")]
                            for t in texts.to_pylist()]}

    return add_columns(docs, text, compute, "secrets array<struct<start: int, end: int, kind: string>>")


def mask(text: str | None) -> str | None:
    """The text with every secret replaced by ``MASK``; overlapping ones become one."""
    if text is None:
        return None
    out, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_texts(docs: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """Replace the secrets in every text; ``length`` names a column that counts its characters.

    All rows and columns stay, in their order and with their types.
    """
    fields = f"`{text}` string" + (f", `{length}` {docs.schema[length].dataType.simpleString()}"
                                   if length else "")

    def compute(texts: pa.Array) -> dict:
        masked = [mask(t) for t in texts.to_pylist()]
        return {text: masked} | ({length: [None if t is None else len(t) for t in masked]}
                                 if length else {})

    return add_columns(docs, text, compute, fields).select(docs.columns)
