"""Title index, relevance ranking and corrections against brute force."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F
from coursefold.operators.search_index import search_index, store_index
from coursefold.plans import browse, search
from coursefold.session import scratch_location
from coursefold.sources.tables import TableSet
from tests.conftest import tables


def test_index_finds_what_title_search_finds(spark):
    location = scratch_location(spark, "index")
    made = spark.createDataFrame([("x1", "ΟΔΟΣ Straße"), ("x2", "οδος STRASSE"), ("x3", "İstanbul ǅ a+b"), ("x4", None)],
                                 "_id string, title string")
    catalog = TableSet(spark, tables("odd")).catalog.select("_id", "title").unionByName(made)
    store_index(catalog.limit(3), location)
    postings = store_index(catalog, location)
    for term in ("tion", "PY", "a", "οδοσ", "ß", "ss", "istan", "ǆ", "A+B", "management", "zzzz"):
        found = [r[0] for r in search_index(spark, location, term).collect()]
        literal = catalog.filter(F.regexp_like("title", F.lit(f"(?iu)\\Q{term}\\E")))
        assert len(found) == len(set(found)) and set(found) == {r[0] for r in literal.select("_id").collect()}, term
    assert postings.filter("_id = 'x3'").count() == 3
    with pytest.raises(ValueError):
        search_index(spark, location, "two words")


def brute_ranking(records, terms, k):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    words = lambda text: Counter(w for w in re.split("[ \t\n\x0b\f\r]", text.lower()) if w and w not in stop)
    texts = {i: " ".join(x for x in (title, description) if x is not None) for i, title, description in records}
    counts = {i: words(x) for i, x in texts.items() if x.strip(" \t\n\x0b\f\r")}
    df = Counter(w for c in counts.values() for w in c)
    idf = {w: math.log((len(counts) + 1) / (n + 1)) for w, n in df.items()}

    def unit(c):
        v = {w: n * idf[w] for w, n in c.items() if idf.get(w)}
        length = math.sqrt(sum(x * x for x in v.values()))
        return {w: x / length for w, x in v.items()}

    vectors, out = {i: unit(c) for i, c in counts.items()}, {}
    for term in terms:
        query = unit(words(term))
        scores = [(-round(sum(x * v.get(w, 0) for w, x in query.items()), 9), i) for i, v in vectors.items()]
        for n, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k]):
            out[term, n + 1] = (i, -s)
    return out


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def test_browse_call(spark):
    folder = tables("odd")
    catalog = TableSet(spark, folder).catalog
    ids = sorted(r[0] for r in catalog.filter("language = 'en' and lower(title) like '%tion%'").select("_id").collect())
    for page, limit in ((1, 20), ("3", "7"), (None, "x"), (10 ** 30, 5)):
        row = browse.browse_call(spark, folder, page=page, limit=limit).first()
        size = {20: 20, "7": 7, "x": 20, 5: 5}[limit]
        at = row["current_page"]
        assert at == {1: 1, "3": 3, None: 1}.get(page, (1 << 63) - 1)
        assert [r["_id"] for r in row["courses"]] == ids[(at - 1) * size:at * size]
        assert (row["total_courses"], row["total_pages"]) == (len(ids), -(-len(ids) // size))
    assert browse.browse_call(spark, folder, search="no such title").first()["total_pages"] == 0
    for wrong in ({"page": -1}, {"limit": "-5"}, {"search": "("}):
        with pytest.raises(ValueError):
            browse.browse_call(spark, folder, **wrong)
