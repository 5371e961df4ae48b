"""String expressions shared by the harvest, recommend and browse jobs."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, functions as F

# The six characters the tokenizer splits on: space, tab, line feed,
# vertical tab, form feed, carriage return (Java's ``\s``).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_text(title="title", description="description") -> Column:
    """Title and description joined by one space, null parts skipped, lower-cased."""
    return F.lower(F.concat_ws(" ", _col(title), _col(description)))


def is_blank(text) -> Column:
    """True for empty text or text made only of tokenizer whitespace."""
    return F.regexp_like(F.coalesce(_col(text), F.lit("")), F.lit(f"^{WHITESPACE_CLASS}*$"))


def whitespace_tokens(text) -> Column:
    """Split at every single whitespace character; trailing empty tokens dropped.

    Consecutive separators give empty tokens between them and a leading
    separator gives a leading empty token, as Java's ``String.split`` does.
    """
    trimmed = F.regexp_replace(_col(text), f"{WHITESPACE_CLASS}+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_CLASS))


def slug_to_label(slug) -> Column:
    """Subject slug to display label: '_' becomes a space, words capitalized.

    Words are delimited by white space, so 'sci-fi' gives 'Sci-fi' and
    'political_science' gives 'Political Science'.
    """
    return F.initcap(F.translate(_col(slug), "_", " "))


def description_snippet(description="description", n: int = 100) -> Column:
    """First ``n`` characters plus '...', or 'No description' for null or empty text."""
    d = _col(description)
    return F.when(d.isNotNull() & (F.length(d) > 0),
                  F.concat(F.substring(d, 1, n), F.lit("..."))).otherwise(F.lit("No description"))


def score_percent(score) -> Column:
    """A similarity score as a whole percentage, halves rounded away from zero."""
    return F.round(_col(score) * 100).cast("int")


def integer_prefix(raw) -> Column:
    """Read a string like an integer prefix: leading Unicode white space skipped, an
    optional sign, then the longest run of ASCII digits. Null when there is no
    digit; a value too large or too small for a long gives the nearest long."""
    digits = F.regexp_extract(_col(raw), r"^[\s\x0b\x85\p{Z}\ufeff]*([+-]?[0-9]+)", 1)
    nearest = F.when(digits.startswith("-"), F.lit(-(1 << 63))).otherwise(F.lit((1 << 63) - 1))
    return F.when(digits != "", F.coalesce(digits.try_cast("long"), nearest))


@lru_cache
def _case_pairs() -> tuple[str, str]:
    """Every character that upper- and then lower-casing by single characters changes, and its result."""
    def one(changed: str, char: str) -> str:
        return changed if len(changed) == 1 else char

    before, after = [], []
    for char in map(chr, chain(range(0xD800), range(0xE000, 0x110000))):
        # a character whose capitals are several letters can still have one title-case letter
        upper = one(char.upper(), one(char.title(), char))
        lower = upper.lower()[0]
        if lower != char:
            before.append(char)
            after.append(lower)
    return "".join(before), "".join(after)


def fold_case(text) -> Column:
    """Text in which characters that differ in case alone are equal, as a pattern search that
    ignores case takes them: one character stays one, so sigma has one form and sharp s stays."""
    return F.translate(_col(text), *_case_pairs())
