"""Recommend job: TF-IDF vectors, same-category similarity pairs, top-k neighbours.

Flow: catalog -> corpus (text of title and description) -> MLlib TF-IDF fitted
on the whole corpus -> sparse unit vectors -> tiled same-category self-join
(exact by default, LSH-blocked on request) -> rank per item -> nested
neighbour lists, published atomically as the neighbour table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from coursefold.functions.text import score_percent
from coursefold.operators import features as feat
from coursefold.operators.copies import (copy_pairs, distinct_vectors, in_degrees, item_pairs, known_vectors,
                                         neighbour_lists, rank_vectors)
from coursefold.operators.joins import join_checked
from coursefold.operators.ranking import flat_neighbours, nest_neighbours
from coursefold.operators.similarity import (DEFAULT_LSH_SEED, DEFAULT_THRESHOLD, DEFAULT_TILE,
                                             blocked_pairs, lsh_buckets as lsh_bucket_rows, lsh_codes)
from coursefold.operators.whole_blocks import block_items, block_lists
from coursefold.schemas import NEIGHBOURS
from coursefold.session import cut_lineage, scratch_location, stored
from coursefold.sources.tables import (TableSet, current_snapshot, publish_snapshot, read_groups,
                                       read_snapshot, replace_groups)


# ---------------------------------------------------------------- DataFrame level

def item_features(catalog: DataFrame, model: PipelineModel | None = None,
                  num_features: int = feat.NUM_FEATURES, keep=("title", "link", "category")):
    """Unit TF-IDF vectors of the catalog's corpus, and the fitted (or given) model."""
    return feat.featurize(feat.compose_corpus(catalog, keep=keep), model, num_features)


def _vector_pairs(vectors: DataFrame, method: str, **kw) -> DataFrame:
    """Pairs of rows of one category; with ``method="lsh"`` only of those that share a hash bucket."""
    if method == "exact":
        return blocked_pairs(vectors, ["category"], **kw)
    return blocked_pairs(lsh_bucket_rows(vectors), ["category", "hash_table", "bucket"],
                         first_shared=("bucket_codes", "hash_table"), **kw)


def _category_vectors(catalog: DataFrame, model: PipelineModel | None, method: str, carry=(),
                      lsh_seed: int = DEFAULT_LSH_SEED, lsh_tables: int = 3,
                      lsh_bucket_length: float = 1.0, **kw):
    """Term counts of the items that have a category, and what ``blocked_pairs`` needs to compare them.

    The counts are small numbers, and bucket numbers are short where they can be, so the rows stay
    small in a shuffle. For ``method="lsh"`` they hold the ``bucket_codes`` of the weighted vectors.
    Each item has a ``number`` of its own, and ``first``, which it shares with items of equal vectors.
    """
    if method not in ("exact", "lsh"):
        raise ValueError(f"unknown method {method!r}")
    keep = dict.fromkeys(("number", "category", *carry))
    vectors, model = item_features(catalog.withColumn("number", F.monotonically_increasing_id()), model, keep=tuple(keep))
    codes = []
    if method == "lsh":
        vectors, codes = lsh_codes(vectors, lsh_bucket_length, lsh_tables, lsh_seed), ["bucket_codes"]
    weights = model.stages[3].idf.toArray()
    idx, counts = feat.vector_parts("tf")
    rows = known_vectors(vectors, "category", "tf").select(
        "_id", "first", "tf", *keep, *codes,
        idx.cast("array<smallint>" if len(weights) <= 2 ** 15 else "array<int>").alias("idx"),
        counts.cast("array<int>").alias("w"))
    return rows, kw | {"dim": len(weights), "weights": weights}


def _distinct(items: DataFrame) -> DataFrame:
    """What is compared of the items: each vector of a category once."""
    return distinct_vectors(items, "tf", [c for c in ("category", "idx", "w", "bucket_codes") if c in items.columns])


def similarity_pairs(catalog: DataFrame, method: str = "exact", threshold: float = DEFAULT_THRESHOLD,
                     tile_size: int = DEFAULT_TILE, model: PipelineModel | None = None, **kw) -> DataFrame:
    """Ordered same-category pairs with score (cosine, 9 decimals) above ``threshold``.

    ``method="exact"`` compares every pair of a category; ``method="lsh"``
    compares only pairs that share a random-projection bucket in one of the
    hash tables, as an approximate join.
    """
    vectors, options = _category_vectors(catalog, model, method, **kw)
    return _vector_pairs(vectors, method, threshold=threshold, tile_size=tile_size, **options)


def _close_vectors(firsts: DataFrame, method: str, k: int, threshold: float, tile_size: int,
                   options: dict, wanted: DataFrame | None = None) -> DataFrame:
    """Pairs that hold all vectors whose items rank ``k`` or better; with ``wanted``, only those of its ``first``."""
    pairs = _vector_pairs(firsts, method, carry=("copies", "category"), threshold=threshold, k=k,
                          tile_size=tile_size, **options).withColumnRenamed("similar_category", "category")
    pairs = pairs.unionByName(copy_pairs(firsts, options["weights"], ("category",)).filter(F.col("score") > threshold))
    if wanted is not None:
        pairs = pairs.join(wanted.select(F.col("first").alias("_id")).distinct(), "_id", "left_semi")
    return cut_lineage(pairs)


def ranked_lists(catalog: DataFrame, k: int = 5, method: str = "exact",
                 threshold: float = DEFAULT_THRESHOLD, tile_size: int = DEFAULT_TILE,
                 model: PipelineModel | None = None, carry=("title", "link"), most: int | None = None,
                 own=(), wanted: DataFrame | None = None, **kw) -> DataFrame:
    """The neighbours of rank ``k`` or better of every item, ties kept, as one list per item.

    Items with equal vectors are compared once. Only numbers of vectors are ranked; titles and
    links join the neighbours that are kept. ``most`` ends each list after so many neighbours.
    The columns ``own`` of the item itself, some of ``carry``, stand beside its list. With
    ``wanted``, rows with an ``_id``, only the items named there get a list.
    """
    items, options = _category_vectors(catalog, model, method, carry, **kw)
    if wanted is not None:
        named = items.select(*dict.fromkeys(["first", "number", "_id", "category", *own]))
        wanted = cut_lineage(join_checked(named, wanted.select("_id"), "_id", "left_semi"))
    pairs = _close_vectors(_distinct(items), method, k, threshold, tile_size, options, wanted)
    small, large = _by_size(tile_size, items, pairs, items, wanted)
    lists = block_lists(small[0], small[1], "category", k, carry, most, own, small[2])
    if large is None:
        return lists
    pairs, items, wanted = large
    return lists.unionByName(neighbour_lists(rank_vectors(pairs.drop("category"), k), items, carry, most, own, wanted))


def _by_size(tile_size: int, items: DataFrame, *frames: DataFrame | None):
    """The ``frames``' rows of categories that fit a group, and those of larger ones, or None if there are none.

    A group may hold as many items as two tiles do.
    """
    sizes = items.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    large = cut_lineage(sizes.filter(F.col("n") > 2 * tile_size).select("category"))
    if large.isEmpty():
        return frames, None
    return tuple([None if f is None else f.join(large, "category", how) for f in frames]
                 for how in ("left_anti", "left_semi"))


RANKED = ("similar_id", "similar_title", "similar_link", "score", "rank")


def ranked_neighbours(catalog: DataFrame, k: int = 5, method: str = "exact", **kw) -> DataFrame:
    """One row per item and neighbour of rank ``k`` or better; ties share a rank and are kept."""
    return flat_neighbours(ranked_lists(catalog, k, method, **kw), *RANKED)


# ---------------------------------------------------------------- jobs over a table folder

def compose_item_text(spark: SparkSession, tables: str) -> DataFrame:
    """Recommender corpus: lower-cased title + description per non-blank item."""
    return feat.compose_corpus(TableSet(spark, tables).catalog).select(
        "_id", "title", "link", "category", "text")


def tokenize_items(spark: SparkSession, tables: str) -> DataFrame:
    corpus = feat.compose_corpus(TableSet(spark, tables).catalog)
    return feat.token_stages().transform(corpus).select("_id", "tokens")


def remove_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    corpus = feat.compose_corpus(TableSet(spark, tables).catalog)
    return feat.token_stages().transform(corpus).select(
        "_id", F.col("kept").alias("tokens"), F.size("kept").cast("int").alias("n_tokens"))


def hashed_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    corpus = feat.compose_corpus(TableSet(spark, tables).catalog)
    return feat.sparse_entries(feat.token_stages().transform(corpus), "tf", "tf")


def idf_weights(spark: SparkSession, tables: str) -> DataFrame:
    _, model = item_features(TableSet(spark, tables).catalog)
    return feat.idf_table(spark, model)


def tfidf_vectors(spark: SparkSession, tables: str) -> DataFrame:
    vectors, _ = item_features(TableSet(spark, tables).catalog)
    return feat.sparse_entries(vectors, "features", "weight")


def empty_vector_items(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus items with a zero vector: only stop words, or only zero-IDF buckets."""
    vectors, _ = item_features(TableSet(spark, tables).catalog)
    return vectors.filter(feat.is_zero_vector("features")).select(
        "_id", "category",
        F.when(F.size(feat.vector_parts("tf")[1]) == 0, "no_tokens").otherwise("zero_weight").alias("reason"))


def lsh_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket of every non-zero item vector in each of 3 seeded hash tables (length 1.0)."""
    vectors, _ = item_features(TableSet(spark, tables).catalog)
    coded = lsh_codes(vectors.filter(~feat.is_zero_vector("features")).select("_id", "features"))
    return lsh_bucket_rows(coded).select("_id", "hash_table", "bucket")


def similarity_pairs_exact(spark: SparkSession, tables: str) -> DataFrame:
    return similarity_pairs(TableSet(spark, tables).catalog)


def similarity_pairs_lsh(spark: SparkSession, tables: str) -> DataFrame:
    return similarity_pairs(TableSet(spark, tables).catalog, method="lsh")


def recommend_similar(spark: SparkSession, tables: str, k: int = 5, method: str = "exact",
                      neighbours_location: str | None = None) -> DataFrame:
    """Flagship: top-``k`` same-category neighbours of every item, ties kept.

    The pairs are ranked once, the nested lists are published as the neighbour
    table (atomically replacing the previous one) and the flat rows are returned.
    """
    lists = stored(ranked_lists(TableSet(spark, tables).catalog, k=k, method=method), "ranked")
    publish_snapshot(nest_neighbours(lists), neighbours_location or scratch_location(spark, "neighbours"),
                     compression="zstd")
    return flat_neighbours(lists, *RANKED)


def recommend_similar_lsh(spark: SparkSession, tables: str, k: int = 5,
                          neighbours_location: str | None = None) -> DataFrame:
    return recommend_similar(spark, tables, k=k, method="lsh",
                             neighbours_location=neighbours_location)


def recommend_exactly_k(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Top ``k`` per item with ties broken by neighbour id: never more than ``k`` rows."""
    lists = ranked_lists(TableSet(spark, tables).catalog, k=k, carry=("title",), most=k)
    return lists.select("_id", F.posexplode("neighbours").alias("at", "n")).select(
        "_id", "n.similar_id", "n.similar_title", "n.score", (F.col("at") + 1).alias("position"))


def collect_neighbour_lists(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    return nest_neighbours(ranked_lists(TableSet(spark, tables).catalog, k=k))


def neighbours_overwrite(spark: SparkSession, tables: str, k: int = 5,
                         neighbours_location: str | None = None) -> DataFrame:
    """Publish fresh neighbour lists over the stored table and read the table back."""
    location = neighbours_location or scratch_location(spark, "neighbours")
    publish_snapshot(nest_neighbours(ranked_lists(TableSet(spark, tables).catalog, k=k)),
                     location, compression="zstd")
    return read_snapshot(spark, location, NEIGHBOURS)


def neighbour_match_percent(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Display rows of every stored neighbour list: title, link and whole percent."""
    nested = nest_neighbours(ranked_lists(TableSet(spark, tables).catalog, k=k))
    return (nested.select("_id", F.posexplode("similar_courses").alias("pos", "n"))
                  .select("_id", F.col("pos").cast("int"), "n.title", "n.link",
                          score_percent("n.score").alias("percent")))


def neighbour_in_degree(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """How many items list each item among their kept neighbours."""
    items, options = _category_vectors(TableSet(spark, tables).catalog, None, "exact")
    firsts = _distinct(items)
    pairs = cut_lineage(rank_vectors(_close_vectors(firsts, "exact", k, DEFAULT_THRESHOLD, DEFAULT_TILE, options), k))
    return items.select("first", "_id", "category").join(in_degrees(pairs, firsts), "first").select(
        "_id", "category", "in_degree")


def near_duplicate_pairs(spark: SparkSession, tables: str, min_score: float = 0.999999,
                         tile_size: int = DEFAULT_TILE) -> DataFrame:
    """Same-category pairs with (nearly) identical vectors, once per unordered pair."""
    items, options = _category_vectors(TableSet(spark, tables).catalog, None, "exact", ("link", "source_name"))
    firsts = _distinct(items)
    alike = blocked_pairs(firsts, ["category"], min_score, tile_size=tile_size, carry=("category",), inclusive=True, **options)
    own = copy_pairs(firsts, options["weights"], ("category",)).filter(F.col("score") >= min_score)
    alike = cut_lineage(alike.withColumnRenamed("similar_category", "category").unionByName(own.drop("similar_copies")))
    carry = ("link", "source_name")
    small, large = _by_size(tile_size, items, alike, items)
    pairs = block_items(*small, "category", carry)
    if large is not None:
        pairs = pairs.unionByName(item_pairs(large[0].drop("category"), large[1], carry))
    same = (F.col("link") == F.col("similar_link")) & (F.col("source_name") == F.col("similar_source_name"))
    return pairs.select(
        "_id", F.col("similar_id").alias("other_id"), "score", F.coalesce(same, F.lit(False)).alias("same_link"))


def category_pair_load(spark: SparkSession, tables: str) -> DataFrame:
    """Items with text per category and the ordered pairs the exact join scores."""
    corpus = feat.compose_corpus(TableSet(spark, tables).catalog).filter(
        F.col("category").isNotNull())
    return (corpus.groupBy("category").agg(F.count(F.lit(1)).alias("items"))
                  .withColumn("pairs", F.col("items") * (F.col("items") - 1)))


# ---------------------------------------------------------------- incremental refresh

RANKED_WITH_CATEGORY = ("_id string, similar_id string, similar_title string, similar_link string, "
                        "score double, rank int, category string")


def ranked_by_category(catalog: DataFrame, model: PipelineModel, k: int = 5) -> DataFrame:
    """Ranked neighbour rows plus the item's category (pairs never cross categories)."""
    lists = ranked_lists(catalog, k, model=model, carry=("title", "link", "category"))
    return flat_neighbours(lists, *RANKED, "similar_category").withColumnRenamed("similar_category", "category")


def save_weights(model: PipelineModel, location: str) -> None:
    """Save fitted weights to a new location (an existing one is an error, never replaced)."""
    model.write().save(location)


def load_weights(location: str) -> PipelineModel:
    return PipelineModel.load(location)


def refresh_neighbours(catalog: DataFrame, new_records: DataFrame, model: PipelineModel,
                       location: str, k: int = 5) -> None:
    """Bring the neighbour rows stored at ``location`` up to ``catalog`` + ``new_records``.

    Pairs never leave a category and the weights do not move, so only the
    categories holding new records can change: those are recomputed over the
    combined corpus and replaced; the files of every other category stay.
    """
    touched = cut_lineage(categories_of(new_records))
    columns = ["_id", "title", "description", "category", "link"]
    combined = catalog.select(*columns).unionByName(new_records.select(*columns))
    fresh = ranked_by_category(combined.join(touched, "category", "left_semi"), model, k)
    replace_groups(fresh, location, "category", touched)


def categories_of(records: DataFrame) -> DataFrame:
    return records.filter(F.col("category").isNotNull()).select("category").distinct()


def refresh_neighbours_frozen_idf(spark: SparkSession, tables: str, run_id: int | None = None,
                                  k: int = 5, weights_location: str | None = None,
                                  neighbours_location: str | None = None) -> DataFrame:
    """Add one run's records to the neighbour table with weights fitted before the run.

    The weights are fitted on catalog rows older than the run, saved and
    loaded back; in the stored table (neighbours of the whole catalog under
    those weights) only the categories that the run touched are then replaced,
    all at once.
    """
    from coursefold.plans.harvest import resolve_run_id, run_records
    t = TableSet(spark, tables)
    run = resolve_run_id(spark, t, run_id)
    started = t.harvest_runs.filter(F.col("run_id") == run).select("started_at")
    catalog = t.catalog
    before = catalog.join(started, F.col("last_updated") < F.col("started_at"), "left_semi")
    weights_location = weights_location or scratch_location(spark, "tfidf_weights")
    neighbours_location = neighbours_location or scratch_location(spark, "neighbour_rows")
    _, fitted = item_features(before)
    save_weights(fitted, weights_location)
    model = load_weights(weights_location)
    if current_snapshot(spark, f"{neighbours_location}/groups") is None:
        replace_groups(ranked_by_category(catalog, model, k), neighbours_location, "category",
                       categories_of(catalog))
    refresh_neighbours(catalog, run_records(t, run), model, neighbours_location, k)
    return read_groups(spark, neighbours_location, RANKED_WITH_CATEGORY, "category").drop("category")


def neighbour_coverage(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Per category: items with text, items with at least one neighbour, and their share.

    Shows where the recommender has nothing to offer (small or noisy
    categories) next to the categories that carry most of its work.
    """
    catalog = TableSet(spark, tables).catalog
    corpus = feat.compose_corpus(catalog, keep=("category",)).filter(F.col("category").isNotNull())
    items = corpus.groupBy("category").agg(F.count(F.lit(1)).alias("items"))
    lists = ranked_lists(catalog, k, carry=("category",), own=("category",))
    covered = lists.groupBy("category").agg(F.count_distinct("_id").alias("with_neighbours"))
    return (items.join(covered, "category", "left")
                 .select("category", "items",
                         F.coalesce("with_neighbours", F.lit(0)).alias("with_neighbours"),
                         F.round(F.coalesce("with_neighbours", F.lit(0)) / F.col("items"), 4)
                          .alias("share")))


def neighbour_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Items whose published neighbours changed, with how many entered and dropped.

    A neighbour is its title and link; it can stand in a list several times and
    each time counts. Order and scores don't matter, since every refit moves them.
    """
    t = TableSet(spark, tables)

    def listed(snapshot: DataFrame, before: int) -> DataFrame:
        return (snapshot.select("_id", F.explode("similar_courses").alias("n"))
                .filter(F.col("n").isNotNull())
                .select("_id", "n.title", "n.link", F.lit(before).alias("before"),
                        F.lit(1 - before).alias("after")))

    each = (listed(t.neighbours_previous, 1).unionByName(listed(t.neighbours_current, 0))
            .groupBy("_id", "title", "link").agg(F.sum("before").alias("b"), F.sum("after").alias("a")))
    return (each.groupBy("_id").agg(
        F.sum("b").alias("n_before"), F.sum("a").alias("n_after"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("entered"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("dropped"))
        .filter("entered + dropped > 0"))


def suggest_course_categories(spark: SparkSession, tables: str) -> DataFrame:
    """A category for every course without one: that whose courses are most like it on average.

    Every category has a profile, the mean vector of its courses. A course is compared with the
    profiles that share a bucket with it; they are few, whatever the number of courses.
    """
    from coursefold.operators.catalog import latest_per_record
    courses = latest_per_record(TableSet(spark, tables).catalog).filter("source_name = 'Coursera'").withColumn(
        "category", F.lower(F.trim("category")))
    vectors, _ = item_features(courses, keep=("category",))
    entries = cut_lineage(feat.sparse_entries(vectors, "features", "w", keep=("_id", "category")))
    unplaced = F.coalesce(F.col("category").isin("", "general"), F.lit(True))
    totals = entries.filter(~unplaced).groupBy("category", "bucket").agg(F.sum("w").alias("total"))
    lengths = totals.groupBy("category").agg(F.sqrt(F.sum(F.col("total") * F.col("total"))).alias("length"))
    profiles = totals.join(lengths, "category").select(
        F.col("category").alias("suggested"), "bucket", (F.col("total") / F.col("length")).alias("share"))
    scores = (entries.filter(unplaced).select("_id", "bucket", "w").join(profiles, "bucket")
              .groupBy("_id", "suggested").agg(F.round(F.sum(F.col("w") * F.col("share")), 9).alias("score"))
              .filter("score > 0"))
    best = scores.groupBy("_id").agg(F.min(F.struct(-F.col("score"), "suggested", "score")).alias("best"))
    return courses.filter(unplaced).select("_id").join(best, "_id", "left").select("_id", "best.suggested", "best.score")
