"""Language identification by compression.

A text in some language compresses best with a dictionary of that language,
since the compressor can point to words it has seen there. Each language gets
a dictionary of raw text; the smallest output names the language, and a text
whose outputs are nearly as small for another language is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

from coursefold.llm.rows import add_columns, keep_rows

UNKNOWN = "und"
#: Bounds of the sample that the dictionaries are made of: excerpts for each
#: language, and characters in an excerpt.
EXCERPTS, EXCERPT_CHARS = 200, 600
#: Texts are compressed in blocks, so that a long one can't become its own dictionary.
BLOCK_BYTES = 1024
#: Bytes saved by the best dictionary, per unit of log odds over the others.
BYTES_PER_NAT = 2.0
LEAST_SCORE = 0.5
#: Short matches tell languages apart, so three or four letters must do for one.
SETTINGS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, hash_log=15, chain_log=15,
    search_log=3, write_content_size=False, write_checksum=False, write_dict_id=False)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalpha() else 32
               for c in range(256))


def plain_words(text: str) -> bytes:
    """Lower-case words with one space between, without ASCII digits and signs."""
    return b" ".join(text.lower().encode().translate(_LOWER).split())


def learn_dictionaries(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> dict[str, bytes]:
    """A dictionary of raw text for each language, from a bounded sample of labelled rows.

    The sample is drawn by a hash of the text, so copies of a text count once,
    and takes its excerpts from anywhere in the texts. Rows without a language
    or a text teach nothing; without any other rows there is no dictionary.
    """
    known = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
             .filter(F.col("lang").isNotNull() & (F.length("text") > 0))
             .withColumn("_draw", F.xxhash64("text")))
    texts = known.groupBy("lang").agg(F.approx_count_distinct("_draw").alias("_texts"))
    # hashes spread evenly, so the lowest share of them holds about four times the texts needed
    share = F.shiftrightunsigned("_draw", 32) / float(1 << 32)
    start = F.expr(f"1 + cast(pmod(xxhash64(text, 1), greatest(1, length(text) - {EXCERPT_CHARS})) as int)")
    rows = (known.join(F.broadcast(texts), "lang").filter(share * F.col("_texts") < 4 * EXCERPTS)
            .select("lang", share.alias("draw"),
                    F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"))
            .groupBy("lang", "draw").agg(F.min("excerpt").alias("excerpt")).collect())
    excerpts: dict[str, dict] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["draw"])):
        excerpts.setdefault(r["lang"], {})[r["draw"]] = r["excerpt"]
    return {name: plain_words(" ".join(list(found.values())[:EXCERPTS]))
            for name, found in excerpts.items()}


class Identifier:
    """Predicts the languages of arrays of texts in a task."""

    def __init__(self, shared):
        self.shared, self.compressors = shared, None

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        if self.compressors is None:
            self.names = sorted(self.shared.value)
            self.compressors = [compressor(self.shared.value[name]) for name in self.names]
        lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_pylist()
        found = [self.predict(plain_words(t.as_py())) if ok and self.names else (UNKNOWN, 0.0)
                 for t, ok in zip(texts, lettered)]
        return {"lang_pred": [name for name, _ in found], "score": [score for _, score in found]}

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and, from the margins, how likely it is among those known."""
        blocks = [text[a:a + BLOCK_BYTES] for a in range(0, len(text), BLOCK_BYTES)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors])
        best = int(sizes.argmin())
        odds = np.exp((sizes[best] - sizes) / BYTES_PER_NAT)
        return self.names[best], float(1 / odds.sum())


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=SETTINGS)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=SETTINGS)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
             least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row.

    The whole text counts. A null text or one without a letter is ``und``
    with score 0. A row is rejected if its score is below ``least_score``,
    which means that another language fits about as well; ties go to the
    first name. Columns of the three names are replaced; the others stay.
    """
    model = Identifier(docs.sparkSession.sparkContext.broadcast(dictionaries))

    def compute(texts):
        found = model(texts)
        return found | {"rejected": [s < least_score for s in found["score"]]}

    return add_columns(docs, text, compute, "lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                    least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows that ``identify`` does not reject, with their columns as they are."""
    model = Identifier(docs.sparkSession.sparkContext.broadcast(dictionaries))
    return keep_rows(docs, text, lambda t: np.array(model(t)["score"], float) >= least_score)
