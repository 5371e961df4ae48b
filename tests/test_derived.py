"""Queries without a SQL statement, checked by brute force, error bounds or consistency."""

import json

import duckdb
import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from coursefold.plans import browse as PB
from coursefold.plans import harvest as PH
from coursefold.plans import recommend as R
from coursefold.sources.tables import TableSet
from tests import reference_features as ref
from tests.conftest import tables


def _canonical(text):
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def test_flattened_items_match_stored_json(spark):
    folder = tables("odd")
    got = sorted((r.page_id, r.pos, _canonical(r.item_json))
                 for r in PH.flatten_course_items(spark, folder).collect())
    kept = {(r.page_id) for r in PH.drop_failed_pages(spark, folder).filter("feed = 'course'").collect()}
    rows = duckdb.sql(f"""
        SELECT DISTINCT page_id, body FROM '{folder}/course_pages.parquet'""").fetchall()
    want = sorted((pid, i, json.dumps(item, sort_keys=True, ensure_ascii=False))
                  for pid, body in rows if pid in kept
                  for i, item in enumerate(json.loads(body)["elements"]))
    assert got == want


def test_tokens_match_plain_python(spark):
    folder = tables("sf0.001")
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    cat = {r._id: (r.title, r.description) for r in TableSet(spark, folder).catalog.collect()}
    tokens = {r._id: list(r.tokens) for r in R.tokenize_items(spark, folder).collect()}
    kept = {r._id: (list(r.tokens), r.n_tokens) for r in R.remove_stop_words(spark, folder).collect()}
    for _id, toks in tokens.items():
        want = ref.tokens_of(ref.text_of(*cat[_id]))
        assert toks == want
        k = [t for t in want if t.lower() not in stop]
        assert kept[_id] == (k, len(k))


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.fixture(scope="module")
def odd_pairs(spark):
    folder = tables("odd")
    rows = [tuple(r) for r in TableSet(spark, folder).catalog
            .select("_id", "title", "description", "category").collect()]
    vecs, _, _, cats = ref.vectors(rows, StopWordsRemover.loadDefaultStopWords("english"))
    return ref.pairs(vecs, cats, threshold=0.0)


def test_near_duplicate_pairs_brute_force(spark, odd_pairs):
    folder = tables("odd")
    want = {(a, b) for (a, b), s in odd_pairs.items() if s >= 0.999999 and a < b}
    got = {(r._id, r.other_id) for r in R.near_duplicate_pairs(spark, folder).collect()}
    assert got == want


def test_envelope_and_counts_agree_with_browse(spark):
    folder = tables("sf0.01")
    answers = {r.request_id: r for r in PB.browse_catalog(spark, folder).collect()}
    counts = {r.request_id: r.total for r in PB.count_matches(spark, folder).collect()}
    envelope = PB.page_envelope(spark, folder).collect()
    assert counts == {k: v.total for k, v in answers.items() if v.status == 200}
    assert len(envelope) == len(counts)
    catalog = {r._id: r for r in TableSet(spark, folder).catalog.collect()}
    for e in envelope:
        a = answers[e.request_id]
        assert [c._id for c in e.courses] == list(a.ids)
        assert (e.current_page, e.total_pages, e.total_courses) == (a.page, a.total_pages, a.total)
        for c in e.courses:
            assert c.title == catalog[c._id].title and c.link == catalog[c._id].link


def test_zero_result_searches_consistent(spark):
    folder = tables("sf0.01")
    from coursefold.operators import browse as B
    t = TableSet(spark, folder)
    answers, _ = B.browse(t.browse_requests, t.catalog)
    req = B.classify_requests(t.browse_requests).select("request_id", "f_search")
    best = {}
    for r in answers.filter("status = 200").join(req, "request_id").collect():
        if r.f_search is not None:
            best[r.f_search] = max(best.get(r.f_search, 0), r.total)
    got = {r.search for r in PB.zero_result_searches(spark, folder).collect()}
    assert got == {s for s, n in best.items() if n == 0}


def test_catalog_append_adds_every_record(spark):
    folder = tables("sf0.001")
    before = TableSet(spark, folder).catalog.count()
    new = PH.harvest_catalog(spark, folder).count()
    after = PH.catalog_append(spark, folder)
    assert after.count() == before + new
    assert after.filter(F.col("rate").isNotNull()).count() == 0


def test_harvest_writes_the_catalog_it_is_given(spark, tmp_path):
    folder, catalog = tables("sf0.001"), str(tmp_path / "catalog")
    rows = [PH.harvest_catalog(spark, folder, 1, catalog, course_base="c:", work_base="w:").count()
            for _ in range(2)]
    stored = spark.read.parquet(catalog)
    assert stored.count() == sum(rows) and rows[0] == stored.select("_id").distinct().count() > 0
    assert stored.filter(~F.col("link").rlike("^(c|w):")).count() == 0


def test_forest_with_small_tiles_keeps_components(spark, odd_pairs):
    from coursefold.operators import features as feat
    from coursefold.operators.graph import connected_components
    from coursefold.operators.similarity import similarity_forest
    folder = tables("odd")
    vectors, _ = R.item_features(TableSet(spark, folder).catalog, keep=("category",))
    rows = feat.nonzero_arrays(vectors.filter(F.col("category").isNotNull()), "features",
                               ("_id", "category"))
    edges = similarity_forest(rows, ["category"], 0.9, tile_size=9)
    comps = connected_components(edges, "_id", "root_id").collect()
    got = {r.node: r.component for r in comps}
    want = {k: v[0] for k, v in _components([(a, b) for (a, b), s in odd_pairs.items()
                                             if s >= 0.9]).items()}
    assert got == want


def test_long_chains_are_one_component(spark):
    from coursefold.operators.graph import connected_components
    order = [(i * 7919) % 1000 for i in range(1000)]
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(2000, 2001)], "src long, dst long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1000)} | {2000: 2000, 2001: 2000}
