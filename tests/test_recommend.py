"""Recommender: features, exact pairs, tiling, top-k pruning, LSH and ranking."""

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from coursefold.operators import features as feat
from coursefold.operators.similarity import blocked_pairs
from coursefold.plans import recommend as R
from coursefold.sources.tables import TableSet
from tests import reference_features as ref
from tests.conftest import tables


@pytest.fixture(scope="module")
def expected(spark):
    rows = [tuple(r) for r in TableSet(spark, tables("sf0.001")).catalog
            .select("_id", "title", "description", "category").collect()]
    stop = StopWordsRemover.loadDefaultStopWords("english")
    vecs, idf, df, cats = ref.vectors(rows, stop)
    return vecs, idf, df, cats, ref.pairs(vecs, cats)


def test_known_buckets():
    assert [ref.bucket(t) for t in ["spark", "data", "python", ""]] == [502, 991, 125, 348]


def test_spark_hashing_matches_known_buckets(spark):
    corpus = spark.createDataFrame([("a", "spark data python")], "_id string, text string")
    got = feat.sparse_entries(feat.token_stages().transform(corpus), "tf", "tf")
    assert sorted(r.bucket for r in got.collect()) == [125, 502, 991]


def test_tokenizer_edges(spark):
    # leading, repeated and trailing separators; punctuation stays on tokens
    corpus = spark.createDataFrame([("a", "a  b\tc, "), ("b", " a"), ("c", "x y")],
                                   "_id string, text string")
    got = {r._id: r.tokens for r in feat.token_stages().transform(corpus).collect()}
    assert got == {"a": ["a", "", "b", "c,"], "b": ["", "a"], "c": ["x y"]}


def test_idf_weights(spark, expected):
    _, idf, df, _, _ = expected
    got = {r.bucket: (r.df, r.idf) for r in R.idf_weights(spark, tables("sf0.001")).collect()}
    assert len(got) == 1024
    for b in range(1024):
        assert got[b][0] == df.get(b, 0)
        assert got[b][1] == pytest.approx(idf[b], abs=1e-12)


def test_tfidf_vectors(spark, expected):
    vecs = expected[0]
    got = {}
    for r in R.tfidf_vectors(spark, tables("sf0.001")).collect():
        got.setdefault(r._id, {})[r.bucket] = r.weight
    want = {k: v for k, v in vecs.items() if v}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k].keys() == v.keys()
        for b, w in v.items():
            assert got[k][b] == pytest.approx(w, abs=1e-9)
        assert sum(w * w for w in got[k].values()) == pytest.approx(1.0, abs=1e-9)


def test_exact_pairs_match_brute_force(spark, expected):
    want = expected[4]
    got = {(r._id, r.similar_id): r.score
           for r in R.similarity_pairs_exact(spark, tables("sf0.001")).collect()}
    assert got.keys() == want.keys()
    for k, s in want.items():
        assert got[k] == pytest.approx(s, abs=1e-9)
    assert all((b, a) in got for a, b in got)


def _rows(spark, folder):
    vectors, model = feat.featurize(feat.compose_corpus(TableSet(spark, folder).catalog))
    return feat.nonzero_arrays(vectors, "features", ("_id", "category", "title", "link"))


def test_tiling_does_not_change_pairs(spark):
    rows = _rows(spark, tables("sf0.001"))
    whole = {tuple(r) for r in blocked_pairs(rows, ["category"]).collect()}
    tiled = {tuple(r) for r in blocked_pairs(rows, ["category"], tile_size=5).collect()}
    assert whole == tiled and whole


def test_lsh_pairs_subset_with_recall(spark):
    exact = {(r._id, r.similar_id): r.score
             for r in R.similarity_pairs_exact(spark, tables("sf0.001")).collect()}
    lsh = R.similarity_pairs_lsh(spark, tables("sf0.001")).collect()
    keys = [(r._id, r.similar_id) for r in lsh]
    assert len(keys) == len(set(keys))
    for r in lsh:
        assert exact[(r._id, r.similar_id)] == pytest.approx(r.score, abs=1e-12)
    assert len(keys) >= 0.9 * len(exact)


def test_recommend_ranks_keep_ties(spark, expected):
    want_pairs = expected[4]
    got = R.recommend_similar(spark, tables("sf0.001")).collect()
    by_item = {}
    for (a, b), s in want_pairs.items():
        by_item.setdefault(a, []).append(s)
    for r in got:
        higher = sum(1 for s in by_item[r._id] if s > r.score)
        assert r.rank == 1 + higher <= 5
    kept = {(r._id, r.similar_id) for r in got}
    for (a, b), s in want_pairs.items():
        if 1 + sum(1 for x in by_item[a] if x > s) <= 5:
            assert (a, b) in kept


def test_neighbour_lists_round_trip(spark):
    folder = tables("sf0.001")
    lists = R.collect_neighbour_lists(spark, folder)
    stored = R.neighbours_overwrite(spark, folder)
    assert sorted(map(str, lists.collect())) == sorted(map(str, stored.collect()))
    first = stored.first()
    scores = [n.score for n in first.similar_courses]
    assert scores == sorted(scores, reverse=True)


def test_exactly_k_never_more_than_k(spark):
    got = R.recommend_exactly_k(spark, tables("odd"))
    counts = got.groupBy("_id").count().agg(F.max("count")).head()[0]
    assert counts <= 5


def test_match_percent_rounds_half_up(spark):
    from coursefold.functions.text import score_percent
    df = spark.createDataFrame([(0.625,), (0.423075,)], "s double")
    assert [r[0] for r in df.select(score_percent("s")).collect()] == [63, 42]


def test_frozen_refresh_equals_full_recompute(spark, tmp_path):
    from coursefold.plans.harvest import harvest_catalog
    folder = tables("sf0.001")
    got = R.refresh_neighbours_frozen_idf(spark, folder, run_id=1, neighbours_location=str(tmp_path))
    t = TableSet(spark, folder)
    started = t.harvest_runs.filter("run_id = 1").select("started_at")
    before = t.catalog.join(started, F.col("last_updated") < F.col("started_at"), "left_semi")
    _, model = R.item_features(before)
    cols = ["_id", "title", "description", "category", "link"]
    combined = t.catalog.select(*cols).unionByName(harvest_catalog(spark, folder, 1).select(*cols))
    full = R.ranked_by_category(combined, model).drop("category")
    norm = lambda df: sorted((r._id, r.similar_id, round(r.score, 9), r.rank) for r in df.collect())
    assert norm(got) == norm(full) and len(norm(got)) > 0
    # the run's version of the rows holds the categories that it touched, and no others
    first, second = sorted(tmp_path.glob("rows/version=*"), key=lambda p: p.stat().st_mtime_ns)
    touched = {r.category for r in harvest_catalog(spark, folder, 1).select("category").distinct().collect()}
    written = {r.category for r in spark.read.parquet(str(second)).select("category").distinct().collect()}
    assert written <= touched and written < {
        r.category for r in spark.read.parquet(str(first)).select("category").distinct().collect()} | touched


def test_odd_tables_match_brute_force(spark):
    folder = tables("odd")
    rows = [tuple(r) for r in TableSet(spark, folder).catalog
            .select("_id", "title", "description", "category").collect()]
    stop = StopWordsRemover.loadDefaultStopWords("english")
    vecs, idf, df, cats = ref.vectors(rows, stop)
    want = ref.pairs(vecs, cats)
    got = {(r._id, r.similar_id): r.score
           for r in R.similarity_pairs_exact(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, s in want.items():
        assert got[k] == pytest.approx(s, abs=1e-9)
    empty = {r._id: r.reason for r in R.empty_vector_items(spark, folder).collect()}
    assert set(empty) == {k for k, v in vecs.items() if not v}
    corpus_ids = {r._id for r in R.compose_item_text(spark, folder).collect()}
    assert corpus_ids == set(cats)


def test_lsh_recommendation_recall(spark):
    folder = tables("sf0.01")
    exact = {(r._id, r.similar_id): (r.score, r.rank)
             for r in R.ranked_neighbours(TableSet(spark, folder).catalog).collect()}
    lsh = {(r._id, r.similar_id): (r.score, r.rank)
           for r in R.ranked_neighbours(TableSet(spark, folder).catalog, method="lsh").collect()}
    pairs = {(r._id, r.similar_id): r.score
             for r in R.similarity_pairs_exact(spark, folder).collect()}
    assert all(pairs[k] == pytest.approx(v[0], abs=1e-12) for k, v in lsh.items())
    assert len(set(lsh) & set(exact)) >= 0.9 * len(exact)
    # a rank can only be better than exact when pairs were missed
    for k, (s, rank) in lsh.items():
        if k in exact:
            assert rank <= exact[k][1]


def test_sql_tokens_equal_ml_tokenizer(spark):
    from coursefold.functions.text import whitespace_tokens
    corpus = feat.compose_corpus(TableSet(spark, tables("odd")).catalog)
    ml = feat.token_stages().transform(corpus).select("_id", "tokens")
    sql = corpus.select("_id", whitespace_tokens("text").alias("tokens"))
    assert sorted(map(tuple, ml.collect())) == sorted(map(tuple, sql.collect()))


def test_large_categories_are_sent_once(spark):
    from coursefold.operators.similarity import tile_pairs
    rows = spark.range(3000).selectExpr("cast(id as string) _id", "'a' category")
    assert tile_pairs(rows, ["category"]).count() == 3000
    rows = spark.range(60000).selectExpr("cast(id as string) _id", "'a' category")
    assert tile_pairs(rows, ["category"]).count() == 60000


class Compared(Exception):
    """Carries the vectors that a query is about to compare."""


@pytest.mark.parametrize("query", [
    R.recommend_similar,
    R.collect_neighbour_lists,
    R.neighbour_coverage,
    R.neighbour_in_degree,
    R.neighbour_match_percent,
    R.neighbours_overwrite,
    R.recommend_exactly_k,
    R.recommend_similar_lsh,
    R.refresh_neighbours_frozen_idf,
    R.near_duplicate_pairs,
])
def test_equal_vectors_are_compared_once(spark, monkeypatch, query):
    def stop(vectors, *args, **options):
        raise Compared(vectors)

    monkeypatch.setattr(R, "blocked_pairs", stop)
    with pytest.raises(Compared) as compared:
        query(spark, tables("sf0.001"))
    vectors = compared.value.args[0]
    vectors = vectors.select("category", "idx", "w", *({"hash_table"} & set(vectors.columns)))
    assert 0 < vectors.count() == vectors.distinct().count()


@pytest.mark.parametrize("query", [
    R.collect_neighbour_lists,
    R.neighbour_coverage,
    R.neighbour_in_degree,
    R.neighbour_match_percent,
    R.neighbours_overwrite,
    R.recommend_exactly_k,
    R.recommend_similar_lsh,
    R.similarity_pairs_exact,
    R.similarity_pairs_lsh,
    R.refresh_neighbours_frozen_idf,
    R.near_duplicate_pairs,
])
def test_counts_are_sent_instead_of_weights(spark, monkeypatch, query):
    def stop(vectors, *args, **options):
        raise Compared(vectors)

    monkeypatch.setattr(R, "blocked_pairs", stop)
    with pytest.raises(Compared) as compared:
        query(spark, tables("sf0.001"))
    vectors = compared.value.args[0]
    assert dict(vectors.dtypes)["idx"] == "array<smallint>" and "features" not in vectors.columns
    counts = vectors.select(F.explode("w").alias("n"))
    assert counts.filter("n = floor(n)").count() == counts.count() > 0


def test_in_degree_counts_copies_without_lists(spark, monkeypatch):
    ranked = R.ranked_neighbours(TableSet(spark, tables("odd")).catalog)
    want = {r.similar_id: r.n for r in ranked.groupBy("similar_id").agg(F.count_distinct("_id").alias("n")).collect()}
    monkeypatch.setattr(R, "neighbour_lists", None)
    got = R.neighbour_in_degree(spark, tables("odd")).collect()
    assert {r._id: r.in_degree for r in got} == want and len(got) == len(want) > 0


def test_near_duplicates_read_the_catalog_once(spark):
    pairs = R.near_duplicate_pairs(spark, tables("sf0.001"))
    assert pairs.count() > 0 and not [f for f in pairs.inputFiles() if "catalog.parquet" in f]


@pytest.mark.parametrize("query", [
    R.neighbours_overwrite,
    R.neighbour_match_percent,
    R.recommend_exactly_k,
    R.recommend_similar_lsh,
    R.refresh_neighbours_frozen_idf,
])
def test_titles_are_sent_once(spark, monkeypatch, query):
    monkeypatch.setattr(R, "neighbour_lists", None)      # joins titles to lists, for larger categories only
    assert query(spark, tables("sf0.001")).count() > 0


@pytest.mark.parametrize("options", [
    {},
    {"most": 2, "carry": ("title",)},
    {"method": "lsh", "carry": ("category",), "own": ("category",)},
    {"wanted": "substr(_id, 1, 1) < '4'"},
])
def test_large_and_small_categories_get_the_same_lists(spark, options):
    catalog = TableSet(spark, tables("odd")).catalog
    if "wanted" in options:
        options = {"wanted": catalog.filter(options["wanted"]).select("_id")}

    def lists(tile_size):
        found = R.ranked_lists(catalog, tile_size=tile_size, **options)
        return sorted(map(repr, found.withColumn("neighbours", F.transform(
            "neighbours", lambda n: n.dropFields("other"))).collect()))

    assert lists(20) == lists(65536) != []


def test_near_duplicates_meet_within_their_category(spark, monkeypatch):
    def pairs(**options):
        return sorted(map(repr, R.near_duplicate_pairs(spark, tables("odd"), **options).collect()))

    joined = pairs(tile_size=20)
    monkeypatch.setattr(R, "item_pairs", None)      # joins items to pairs, for larger categories only
    assert pairs() == joined != []
