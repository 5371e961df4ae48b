"""Harvest: usable pages, retries, item normalization edge cases, stable ids."""

import datetime as dt
import json

from coursefold.operators import pages as P
from coursefold.schemas import COURSE_PAGES, HARVEST_RUNS, SUBJECT_PAGES

T0 = dt.datetime(2025, 1, 1)
COURSE_ITEMS = [
    {"name": "SQL", "slug": "sql", "description": "Joins", "primaryLanguages": ["el", "en"],
     "domainTypes": [{"subdomainId": "data-analysis"}]},
    {},
    {"name": None, "domainTypes": []},
    {"domainTypes": [{}]},
    {"domainTypes": [{"subdomainId": None}]},
    {"primaryLanguages": []},
    {"primaryLanguages": [None]},
    {"slug": None},
]
WORKS = [
    {"title": "States", "key": "/works/W1", "subject": ["a", "b", "c", "d", "e", "f"]},
    {},
    {"subject": []},
    {"subject": ["a", None, "c"], "title": None, "key": ""},
]


def _frames(spark):
    # pages made up for the test, including deliberately broken bodies
    course = [
        (1, 1, 0, 200, json.dumps({"elements": COURSE_ITEMS}), None, T0),
        (1, 1, 0, 200, json.dumps({"elements": COURSE_ITEMS}), None, T0),   # stored twice
        (2, 1, 100, 429, "{}", None, T0),
        (3, 1, 100, 200, json.dumps({"elements": [{"name": "late"}]}), None, T0 + dt.timedelta(1)),
        (4, 1, 100, 200, json.dumps({"elements": [{"name": "early"}]}), None, T0),
        (5, 1, 200, 200, "{bad", None, T0),
        (6, 1, 300, 200, "{}", None, T0),
        (7, 1, 400, None, None, "timeout", T0),
        (8, 1, 500, 200, json.dumps({"elements": []}), None, T0),
    ]
    subject = [(20, 1, "political_science", 0, 200, json.dumps({"works": WORKS}), None, T0)]
    runs = [(1, T0, None, 100, 200, '{"paging":{"total":250}}', None)]
    return (spark.createDataFrame(course, COURSE_PAGES),
            spark.createDataFrame(subject, SUBJECT_PAGES), spark.createDataFrame(runs, HARVEST_RUNS))


def test_kept_pages_and_failures(spark):
    course, subject, _ = _frames(spark)
    pages = P.unify_pages(course, subject)
    kept = {(r.feed, r.request_offset): (r.page_id, r.n_items)
            for r in P.kept_pages(pages).collect()}
    assert kept == {("course", 0): (1, 8), ("course", 100): (3, 1), ("course", 500): (8, 0),
                    ("subject", 0): (20, 4)}
    kinds = {r.page_id: r.kind for r in P.page_outcomes(pages).collect()}
    assert kinds[2] == "http_429" and kinds[5] == "bad_body" and kinds[6] == "no_items"
    assert kinds[7] == "no_response" and kinds[1] is None


def test_probe_outcomes_and_request_grid(spark):
    from coursefold.operators.requests import course_requests, subject_requests
    from coursefold.schemas import SUBJECTS
    # probe answers made up for the test: a good one, a failure, an HTML body and a zero total
    runs = spark.createDataFrame([
        (1, T0, None, 100, 200, '{"paging":{"total":250}}', None),
        (2, T0, None, 100, 503, '{"paging":{"total":250}}', 300),
        (3, T0, T0, 100, 200, "<html>busy</html>", 0),
        (4, T0, T0, 100, 200, '{"paging":{"total":0}}', None),
        (5, T0, T0, 100, 200, '{"elements":[]}', None),
    ], HARVEST_RUNS)
    offsets = sorted((r.run_id, r.request_offset) for r in course_requests(runs).collect())
    assert offsets == [(1, 0), (1, 100), (1, 200)]
    subjects = spark.createDataFrame([("sci-fi", True, T0), ("geology", False, T0)], SUBJECTS)
    grid = sorted((r.run_id, r.category_slug, r.offset_val)
                  for r in subject_requests(runs, subjects).collect())
    assert [g for g in grid if g[0] == 2] == [(2, "sci-fi", 0), (2, "sci-fi", 100), (2, "sci-fi", 200)]
    assert not [g for g in grid if g[0] == 3]
    assert len([g for g in grid if g[0] == 1]) == 10 and all(g[1] == "sci-fi" for g in grid)
