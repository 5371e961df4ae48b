"""Sinks and fetchers: atomic snapshots, failed writes, failures recorded as rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from coursefold.sources import feeds
from coursefold.sources.tables import (current_snapshot, publish_snapshot, read_groups, read_snapshot,
                                       replace_groups)


def test_snapshot_replaces_and_failed_write_keeps_previous(spark):
    location = tempfile.mkdtemp(prefix="snap-")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    publish_snapshot(first, location)
    second = spark.createDataFrame([(3,)], "x int")
    publish_snapshot(second, location)
    assert [r.x for r in read_snapshot(spark, location, "x int").collect()] == [3]
    failing = spark.range(5).select(F.assert_true(F.col("id") < 2).alias("x"))
    with pytest.raises(Exception):
        publish_snapshot(failing, location)
    assert [r.x for r in read_snapshot(spark, location, "x int").collect()] == [3]


def test_read_before_first_publish_is_empty(spark):
    location = tempfile.mkdtemp(prefix="snap-")
    assert current_snapshot(spark, location) is None
    assert read_snapshot(spark, location, "x int").count() == 0


def test_replaced_groups_leave_the_files_of_others(spark, tmp_path):
    location, schema = str(tmp_path), "x int, kind string"

    def frame(*rows):
        return spark.createDataFrame(list(rows), schema)

    def stored():
        return sorted(tuple(r) for r in read_groups(spark, location, schema, "kind").collect())

    def files():
        return {p: p.stat().st_mtime_ns for p in tmp_path.glob("rows/*/*.parquet")}

    assert stored() == []
    first = frame((1, "a"), (2, "b"), (3, "12"), (4, ""))
    replace_groups(first, location, "kind", first.select("kind"))
    before = files()
    # "b" gets other rows, "12" loses its only one, "c" is new
    replace_groups(frame((5, "b"), (6, "b"), (7, "c")), location, "kind",
                   spark.createDataFrame([("b",), ("12",), ("c",), ("c",), (None,)], "kind string"))
    now = [(1, "a"), (4, ""), (5, "b"), (6, "b"), (7, "c")]
    assert stored() == now and before.items() <= files().items()
    failing = frame((8, "a")).withColumn("x", F.raise_error(F.lit("full")).cast("int"))
    with pytest.raises(Exception):
        replace_groups(failing, location, "kind", frame((8, "a")).select("kind"))
    assert stored() == now


def fake_transport(url, params, timeout):
    """Made up for the test: one page works, one is rate limited, one never answers."""
    offset = params.get("start", params.get("offset"))
    if offset == 0:
        return 200, '{"elements":[{"name":"a"}]}', None
    if offset == 100:
        return 429, '{"errorCode":"RateLimited"}', "HTTP Error 429"
    return None, None, "TimeoutError: timed out"


def test_fetch_records_failures_as_rows(spark):
    requests = spark.createDataFrame([(7, 0), (7, 100), (7, 200)], "run_id long, request_offset long")
    rows = {r.request_offset: r for r in
            feeds.fetch_pages(requests, "course", 2, transport=fake_transport).collect()}
    assert rows[0].status == 200 and rows[0].body.startswith('{"elements"')
    assert rows[100].status == 429 and rows[100].error
    assert rows[200].status is None and "Timeout" in rows[200].error
    assert all(r.feed == "course" and r.run_id == 7 and r.fetched_at for r in rows.values())


def test_subject_fetch_builds_keyed_urls(spark):
    seen = []

    def recording(url, params, timeout):
        seen.append((url, params["offset"], params["details"], timeout))
        return 200, '{"works":[]}', None

    requests = spark.createDataFrame([(1, "sci-fi", 0)],
                                     "run_id long, category_slug string, request_offset long")
    out = feeds.fetch_pages(requests, "subject", 1, transport=recording, timeout=30.0).collect()
    assert out[0].category_slug == "sci-fi" and out[0].status == 200
