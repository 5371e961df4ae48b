"""Harvest to recommendations, the rebuilt catalog, store documents and derived reports."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from coursefold.plans import store_export
from coursefold.sources.tables import TableSet
from tests.conftest import tables


class _Writer(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, rows):
        from pathlib import Path
        rows = [r.document for r in rows]
        if rows and "note" in self.options:
            with Path(self.options["note"]).open("a") as out:
                out.write(f"{self.options['collection']} {len(rows)}\n")
        if self.options.get("fail"):
            raise OSError("the store is full")
        return WriterCommitMessage()


class _Store(DataSource):
    @classmethod
    def name(cls):
        return "made_up_store"

    def writer(self, schema, overwrite):
        return _Writer(dict(self.options))


def test_store_documents(spark, tmp_path):
    t = TableSet(spark, tables("odd"))
    made = spark.createDataFrame([("ab" * 12, 'q"\n é', dt.datetime(2025, 7, 20, 3, 7, 3, 167999), float("nan")),
                                  ("plain", None, None, 4.5)], "_id string, title string, last_updated timestamp, rate double")
    rest = [c for c in t.catalog.columns if c not in made.columns]
    documents = [r["document"] for r in store_export.course_documents(
        made.select("*", *(F.lit(None).cast("string").alias(c) for c in rest))).collect()]
    assert documents == ['{"_id":{"$oid":"' + "ab" * 12 + '"},"title":"q\\"\\n é","last_updated":{"$date":"2025-07-20T03:07:03.167Z"}}',
                         '{"_id":"plain","rate":4.5}']
    spark.dataSource.register(_Store)
    note = tmp_path / "note"
    found = store_export.export_store_documents(spark, tables("odd"), fmt="made_up_store", note=str(note), collection="x")
    written = sum(int(line.split()[1]) for line in note.read_text().splitlines())
    assert written == found.count() == t.catalog.count() + t.neighbours_current.count()
    stored = {r["_id"]: r["similar_courses"] for r in t.neighbours_current.collect()}
    for r in found.filter("collection = 'similarCourses'").collect():
        document = json.loads(r["document"])
        lists = [n and {k: v for k, v in n.asDict().items() if v is not None} for n in stored[r["_id"]] or []]
        assert document == {"_id": r["_id"], "similar_courses": lists}
    with pytest.raises(Exception, match="the store is full"):
        store_export.export_store_documents(spark, tables("odd"), fmt="made_up_store", fail="yes")
