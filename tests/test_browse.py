"""Browse: parameter parsing, filters, paging, positions, against a brute-force statement."""

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from coursefold.operators import browse as B
from coursefold.operators.positions import positions_within, seek_position
from coursefold.schemas import BROWSE_REQUESTS, CATALOG

T0 = dt.datetime(2025, 1, 1)


def _catalog(spark):
    rows = []
    cats = ["General", "data", None, "General "]
    for i in range(57):
        title = None if i % 11 == 0 else ("ΦΥΣΙΚΗ intro" if i % 7 == 0 else f"Python course {i}")
        rows.append((f"{i:024x}", title, "desc", cats[i % 4], ["en", "fr"][i % 2],
                     ["Unknown", "N/A"][i % 3 == 0], ["Coursera", "OpenLibrary"][i % 5 == 0],
                     f"l{i}", T0, None))
    return spark.createDataFrame(rows, CATALOG)


def _requests(spark):
    rows = [
        (1, T0, "python", None, None, None, None, "2", "10"),
        (2, T0, "", "General", "All", "", None, None, None),
        (3, T0, "φυσικη", None, None, None, None, " 3", "abc"),
        (4, T0, "(", None, None, None, None, "1", "20"),
        (5, T0, None, None, None, None, None, "-1", "20"),
        (6, T0, None, None, None, None, None, "1", "-5"),
        (7, T0, None, "data", "Unknown", "fr", "Coursera", "1e3", "0"),
        (8, T0, "COURSE 1", None, None, None, None, "2.5", "4"),
        (9, T0, "python", None, None, None, None, "999999", "20"),
        (10, T0, "nomatch", None, None, None, None, "1", "20"),
        (11, T0, "c++", None, None, None, None, "1", "20"),
        (12, T0, None, None, None, None, None, "3", "20"),
    ]
    return spark.createDataFrame(rows, BROWSE_REQUESTS)


def test_parse_params(spark):
    got = {r.request_id: (r.page, r.page_size, r.status)
           for r in B.parse_params(_requests(spark)).collect()}
    assert got[1] == (2, 10, 200)
    assert got[2] == (1, 20, 200)
    assert got[3] == (3, 20, 200)
    assert got[5] == (-1, 20, 400)
    assert got[6] == (1, -5, 400)
    assert got[7] == (1, 20, 200)
    assert got[8] == (2, 4, 200)


def test_errors(spark):
    got = {r.request_id: (r.status, r.reason)
           for r in B.classify_requests(_requests(spark)).filter("reason is not null").collect()}
    assert got == {4: (500, "bad_pattern"), 5: (400, "negative_page"),
                   6: (400, "negative_page_size")}


def _brute(cat_rows, req):
    page, size = req["page"], req["page_size"]
    hits = []
    for c in cat_rows:
        if req["f_search"] is not None:
            if c["title"] is None or not re.search(req["f_search"], c["title"], re.I):
                continue
        ok = all(req[f"f_{f}"] is None or c[f] == req[f"f_{f}"] for f in B.FACETS)
        if ok:
            hits.append(c["_id"])
    hits.sort()
    total = len(hits)
    return total, (0 if total == 0 else math.ceil(total / size)), hits[(page - 1) * size: page * size]


def test_browse_matches_brute_force(spark):
    catalog, requests = _catalog(spark), _requests(spark)
    answers, _ = B.browse(requests, catalog)
    got = {r.request_id: r for r in answers.collect()}
    cat_rows = [r.asDict() for r in catalog.collect()]
    for req in B.classify_requests(requests).collect():
        a = got[req.request_id]
        if req.status != 200:
            assert a.total is None and a.ids is None
            continue
        if req.request_id == 11:
            continue   # Java-only pattern syntax; checked separately below
        total, pages, ids = _brute(cat_rows, req.asDict())
        assert (a.total, a.total_pages, list(a.ids)) == (total, pages, ids), req.request_id
    assert got[3].total > 0        # Unicode case folding: φυσικη finds ΦΥΣΙΚΗ
    assert got[9].ids == [] and got[9].total > 0
    assert got[10].total == 0 and got[10].total_pages == 0
    assert got[11].status == 200   # 'c++' is a valid Java pattern (possessive quantifier)


def test_positions_match_row_number(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 3).alias("g"), F.format_string("%05d", (F.col("id") * 7919) % 1000).alias("k"))
    got = positions_within(df, ["g"], "k", prefix_len=2)
    from pyspark.sql import Window
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_top_terms_within_error(spark):
    from coursefold.plans.browse import search_term_counts, top_search_terms_approx
    from tests.conftest import tables
    folder = tables("sf0.01")
    exact = {r.search: r.requests for r in search_term_counts(spark, folder).collect()}
    m = sum(exact.values())
    got = {r.search: r.est_requests for r in top_search_terms_approx(spark, folder).collect()}
    assert len(got) <= 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * m
        assert exact[term] >= twentieth - 0.002 * m
    for term, n in exact.items():
        if n > twentieth + 0.002 * m:
            assert term in got


def test_positions_with_group_sizes(spark):
    from pyspark.sql import Window
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), F.format_string("%04x", (F.col("id") * 7919) % 65536).alias("k"))
    sized = df.join(df.groupBy("g").count().withColumnRenamed("count", "n"), "g")
    from coursefold.operators import positions as P
    got = P.positions_within(sized, ["g"], "k", size_col="n").drop("n")
    # force several buckets per group with a tiny bucket target
    P_len = P.prefix_length
    try:
        P.prefix_length = lambda c: P_len(c, rows_per_bucket=40)
        split = P.positions_within(sized, ["g"], "k", size_col="n").drop("n")
    finally:
        P.prefix_length = P_len
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(got.collect()) == sorted(want.collect()) == sorted(split.collect())


def test_pages_of_ids_with_a_common_start(spark):
    # made up for the test: ids that share their first characters, as ids made in one load do
    ids = sorted(f"65f0c0de{i * 7919 % 2000:016x}" for i in range(2000)) + ["7"]
    df = spark.createDataFrame([(i,) for i in ids], "_id string")
    for skip in (0, 1, 777, 1999, 2000):
        start, before = seek_position(df, "_id", skip, rows=20)
        assert sum(i < start for i in ids) == before <= skip
        assert sum(i.startswith(start) for i in ids) <= 20 and skip < before + 20
    assert seek_position(df.limit(0), "_id", 5) == ("", 0)
    start, before = seek_position(df, "_id", 5000)
    assert sum(i < start for i in ids) == before


def test_equal_requests_share_a_page(spark):
    catalog = spark.range(30).selectExpr(
        "lpad(cast(id as string), 24, '0') _id", "'t' title", "'c' category", "'l' level", "'en' language", "'s' source_name")
    requests = spark.range(2500).selectExpr(
        "id request_id", "cast(null as string) search", "'All' category", "'' level", "cast(null as string) language",
        "'s' source_name", "'2' page_param", "'20' limit_param")
    answers, page_rows = B.browse(requests, catalog)
    assert page_rows.count() == 3 * 10
    assert {len(r.ids) for r in answers.collect()} == {10} and answers.count() == 2500
