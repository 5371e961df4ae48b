r"""Conversations as training text that can be read back exactly.

A turn is written ``[INST]role[/INST]text</s>``. Each turn is read back by a
parser that knows only these marks; where the result is not what was written,
because the turn's own words hold a mark or look like an escaped one, those
words are escaped: ``[INST]`` becomes ``[\INST]`` and ``[\INST]`` becomes
``[\\INST]``. Whole conversations are then read back once more.
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_MARK = r"(INST\]|/INST\]|/s>)"
TRAINED_ROLE = "assistant"


def escape(words: Column) -> Column:
    """Put one backslash more into everything that looks like a mark."""
    return F.regexp_replace(words, r"([\[<])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(words: Column) -> Column:
    return F.regexp_replace(words, r"([\[<])\\(\\*)" + _MARK, "$1$2$3")


def written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, ``array<struct<role, text>>``; null if it breaks the grammar."""
    pieces = F.split(formatted, END, -1)
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), CLOSE, 1)
        text = F.substr(piece, F.char_length(role) + len(OPEN) + len(CLOSE) + 1)
        return F.struct(role.alias("role"), text.alias("text"))

    def sound(piece: Column) -> Column:
        """Begins with a role, and has no other mark."""
        bare = F.replace(F.replace(piece, F.lit(OPEN), F.lit("")), F.lit(CLOSE), F.lit(""))
        return (piece.startswith(OPEN) & F.contains(piece, F.lit(CLOSE))
                & (F.char_length(piece) - F.char_length(bare) == len(OPEN) + len(CLOSE)))

    right = F.forall(turns, sound) & (F.element_at(pieces, -1) == "")
    return F.when(right, F.transform(F.transform(turns, turn), lambda t: F.struct(
        unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text"))))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask on end, as it was before it was escaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``key, formatted, loss``.

    ``loss`` lists the spans (code points from 0, end exclusive) that a model is
    trained on: the texts of the assistant. Turns are in the order of ``turn``, null
    first, then of role and text; repeated rows are turns of their own. A null
    role or text is empty, and rows without a key are one conversation. Other
    columns are ignored. A conversation becomes one value, so it must fit one.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    plain = rows.withColumn("words", written(F.col("role"), F.col("text")))
    same = read_turns(F.col("words")).eqNullSafe(F.array(F.struct("role", "text")))
    safe = plain.withColumn("words", F.when(same, F.col("words")).otherwise(
        written(escape(F.col("role")), escape(F.col("text")))))
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    size, marks = F.char_length("words").cast("long"), len(OPEN) + len(CLOSE)
    placed = (safe.withColumn("at", F.row_number().over(order))
              .withColumn("end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END))
              .withColumn("start", F.col("end") + len(END) - size + marks + F.char_length(escape(F.col("role")))))
    whole = placed.groupBy("key").agg(F.sort_array(F.collect_list(
        F.struct("at", "words", "role", "text", "start", "end"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == TRAINED_ROLE),
                        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    made = whole.select("key", F.array_join(F.transform("turns", lambda t: t["words"]), "").alias("formatted"),
                        spans.alias("loss"), F.transform("turns", lambda t: F.struct(
                            t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    checked = F.when(read_turns(F.col("formatted")).eqNullSafe(F.col("source")), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation can't be read back")))
    return made.select(F.col("key").alias(key), checked.alias("formatted"), "loss")
