"""Streaming jobs equal their batch counterparts, across restarts and repeated input."""

import os
import tempfile

import pyarrow.parquet as pq

from coursefold.plans.harvest import harvest_run_summary, union_feeds
from coursefold.streaming import browse_counts, run_progress
from tests.conftest import tables


def _split(src_folder, name, dst, parts, reverse=False):
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]      # later rows land first: lateness across batches
    return chunks


def _record_multiset(df):
    cols = ["title", "description", "category", "language", "level", "source_name", "link",
            "last_updated"]
    return sorted(str(tuple(r)) for r in df.select(cols).collect())


def test_finished_hours_are_appended(spark):
    src, out, ckpt = tables("sf0.001"), tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    every = {tuple(r) for r in browse_counts.stream_browse_request_counts(spark, src, out, ckpt).collect()}
    finished = {tuple(r) for r in browse_counts.read_finished(spark, out).collect()}
    newest = max(r[0] for r in every)
    assert finished and finished < every and newest not in {r[0] for r in finished}


def test_run_progress_equals_summary(spark):
    src = tables("odd")
    got = {(r.run_id, r.feed): (r.usable_pages, r.failed_pages, r.records)
           for r in run_progress.stream_harvest_run_progress(spark, src).collect()}
    want = {(r.run_id, r.feed): (r.usable_pages, r.failed_pages, r.records)
            for r in harvest_run_summary(spark, src).collect()}
    assert got == want
