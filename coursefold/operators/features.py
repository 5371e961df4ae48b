"""Text features of the recommender: corpus, tokens, hashed TF, IDF, unit vectors.

The vectors are built with MLlib's feature stages (tokenizer, English stop
words, 1,024 hashed buckets, IDF, L2 normalizer), fitted as one
``PipelineModel`` over the whole corpus. The model can be saved and loaded,
so that new records can be scored with weights fitted earlier.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, Normalizer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, functions as F

from coursefold.session import stored

from coursefold.functions.text import compose_text, is_blank

NUM_FEATURES = 1024


def compose_corpus(catalog: DataFrame, keep=("title", "link", "category"),
                   drop_blank: bool = True) -> DataFrame:
    """One row per catalog item with its lower-cased text.

    ``text`` joins title and description with one space, null parts skipped.
    Items whose text is empty or only whitespace are left out (``drop_blank``),
    so they neither get neighbours nor count as documents in the IDF fit.
    """
    out = catalog.select("_id", *keep, compose_text("title", "description").alias("text"))
    if drop_blank:
        out = out.filter(~is_blank("text"))
    return out


def tfidf_pipeline(num_features: int = NUM_FEATURES) -> Pipeline:
    """Tokenizer -> stop words -> hashed term counts -> IDF -> unit length."""
    return Pipeline(stages=[*token_stages(num_features).stages,
                            IDF(inputCol="tf", outputCol="tfidf"),
                            Normalizer(inputCol="tfidf", outputCol="features", p=2.0)])


def token_stages(num_features: int = NUM_FEATURES) -> PipelineModel:
    """The weight-free stages, usable without fitting: tokens, kept tokens, tf."""
    return PipelineModel(stages=[
        Tokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="kept", caseSensitive=False),
        HashingTF(inputCol="kept", outputCol="tf", numFeatures=num_features),
    ])


def fit_tfidf(corpus: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the IDF weights over the whole corpus (one distributed aggregation)."""
    return tfidf_pipeline(num_features).fit(corpus)


def featurize(corpus: DataFrame, model: PipelineModel | None = None,
              num_features: int = NUM_FEATURES) -> tuple[DataFrame, PipelineModel]:
    """Unit TF-IDF vectors of ``corpus`` and the model that made them.

    Without a ``model`` the IDF weights are fitted on this corpus. Term
    counts are computed once and stored in the shared folder, without the text
    and its tokens, so the IDF fit and every use of the vectors share one tokenizing
    pass, nothing stays cached in the session, and a lost executor recomputes
    from the stored counts rather than from the raw catalog.
    """
    stages = token_stages(num_features) if model is None else PipelineModel(stages=model.stages[:3])
    tf = stored(stages.transform(corpus).drop("text", "tokens", "kept"), "term-counts")
    if model is None:
        idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf)
        norm = Normalizer(inputCol="tfidf", outputCol="features", p=2.0)
        model = PipelineModel(stages=[*stages.stages, idf, norm])
    return PipelineModel(stages=model.stages[3:]).transform(tf), model


# A vector's JSON form is its own storage: {"type":0,"size":n,"indices":[..],"values":[..]}
# for sparse vectors, {"type":1,"values":[..]} for dense ones.
_VECTOR_JSON = "struct<v:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


def vector_parts(vector_col: str):
    """``(idx, w)`` arrays of a vector column's stored entries, without densifying.

    Reads the vector's own sparse storage back through Spark's JSON writer,
    which serializes a vector by its storage type; a dense vector gets
    indices ``0..n-1``. Explicitly stored zeros are kept.
    """
    parsed = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _VECTOR_JSON)["v"]
    values = parsed["values"]
    idx = F.when(parsed["type"] == 0, parsed["indices"]).otherwise(
        F.sequence(F.lit(0), F.size(values) - 1))
    return idx, values


def sparse_entries(df: DataFrame, vector_col: str, value_name: str,
                   keep=("_id",)) -> DataFrame:
    """Explode a vector column into ``(keep..., bucket, value)`` rows for non-zero values."""
    idx, values = vector_parts(vector_col)
    return (df.select(*keep, F.explode(F.arrays_zip(idx.alias("b"), values.alias("v"))).alias("_e"))
              .filter(F.col("_e.v") != 0.0)
              .select(*keep, F.col("_e.b").cast("int").alias("bucket"),
                      F.col("_e.v").alias(value_name)))


def nonzero_arrays(df: DataFrame, vector_col: str = "features", keep=("_id",)) -> DataFrame:
    """Compact sparse form of a vector column: parallel arrays ``idx`` and ``w``.

    Zero vectors keep a row with empty arrays; they can never reach a
    positive similarity threshold, and filtering them here would make
    Catalyst evaluate the feature stages a second time inside the pushed-down
    filter. Explicit zero weights (buckets with IDF 0) add nothing to a dot
    product.
    """
    idx, values = vector_parts(vector_col)
    return df.select(*keep, idx.alias("idx"), values.alias("w"))


def idf_table(spark, model: PipelineModel) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket of a fitted model, also where df is 0.

    The table has exactly ``num_features`` rows, taken from the fitted model.
    """
    idf_model = model.stages[3]
    weights = idf_model.idf.toArray().tolist()
    doc_freq = list(idf_model.docFreq)
    rows = [(i, int(doc_freq[i]), float(weights[i])) for i in range(len(weights))]
    return spark.createDataFrame(rows, "bucket int, df bigint, idf double")


def is_zero_vector(vector_col: str = "features"):
    """True when a vector has no non-zero entry."""
    _, values = vector_parts(vector_col)
    return ~F.exists(values, lambda x: x != 0.0)
