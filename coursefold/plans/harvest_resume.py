"""Resumable harvest: commit pages of a run to the catalog exactly once.

A commit log table records, per run, which kept pages already have their
records in the catalog. A resumed run appends only the records of pages not
in the log, then logs those pages, then marks the run finished once every
request has a usable page. Record ids are stable, so should a job stop
between appending records and logging their pages, the retry finds those
ids already in the catalog and does not append them again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursefold.operators import pages as P
from coursefold.operators.records import normalize_items, record_id
from coursefold.schemas import CATALOG, CATALOG_COLUMNS
from coursefold.session import scratch_location
from coursefold.sources.tables import TableSet, append_table, read_table

COMMIT_LOG = "run_id long, feed string, page_id long, committed_at timestamp"
RUN_STATUS = "run_id long, finished_at timestamp"


def _read_or_empty(spark: SparkSession, location: str, schema) -> DataFrame:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return read_table(spark, location, schema)


def run_pages(t: TableSet, run_id: int) -> DataFrame:
    pages = P.unify_pages(t.course_pages, t.subject_pages).filter(F.col("run_id") == F.lit(run_id))
    return P.kept_pages(pages)


def records_of(kept: DataFrame, runs: DataFrame) -> DataFrame:
    return normalize_items(P.flatten_items(kept), runs).withColumn("_id", record_id())


def commit_pages(spark: SparkSession, kept: DataFrame, runs: DataFrame, catalog_location: str,
                 log_location: str) -> None:
    """Append the records of ``kept`` pages that are not yet in the catalog, then log the pages."""
    kept = kept.checkpoint(eager=True)
    existing = _read_or_empty(spark, catalog_location, CATALOG).select("_id")
    new = (records_of(kept, runs).join(existing, "_id", "left_anti")
           .withColumn("rate", F.lit(None).cast("double")).select(*CATALOG_COLUMNS))
    append_table(new, catalog_location)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    append_table(kept.select("run_id", "feed", "page_id", F.lit(now).alias("committed_at")),
                 log_location)


def resume_harvest(spark: SparkSession, tables: str, run_id: int, catalog_location: str,
                   log_location: str, status_location: str) -> DataFrame:
    """Finish a (possibly stopped) run; returns the run's records now in the catalog.

    Safe to repeat and to stop at any point: each repetition commits only the
    pages still missing from the log.
    """
    t = TableSet(spark, tables)
    kept = run_pages(t, run_id)
    log = _read_or_empty(spark, log_location, COMMIT_LOG).filter(F.col("run_id") == run_id)
    pending = kept.join(log.select("feed", "page_id"), ["feed", "page_id"], "left_anti")
    commit_pages(spark, pending, t.harvest_runs, catalog_location, log_location)
    from coursefold.plans.harvest import _all_requests, _request_join
    requests = _all_requests(t).filter(F.col("run_id") == run_id)
    missing = _request_join(requests, kept.select(*P.REQUEST_KEY, F.lit(1).alias("_ok")), "left") \
        .filter(F.col("_ok").isNull()).limit(1).count()
    if missing == 0:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_table(spark.createDataFrame([(run_id, now)], RUN_STATUS), status_location)
    run_ids = records_of(kept, t.harvest_runs).select("_id")
    return read_table(spark, catalog_location, CATALOG).join(run_ids, "_id", "left_semi").select(
        "_id", "title", "description", "category", "language", "level", "source_name", "link",
        "last_updated")


def harvest_restart_after_stop(spark: SparkSession, tables: str, run_id: int | None = None,
                               catalog_location: str | None = None, log_location: str | None = None,
                               status_location: str | None = None) -> DataFrame:
    """Resume a run, by default the last that never finished, from what its commit log holds.

    Without locations the three tables start empty in the work folder, so all pages are pending.
    """
    if run_id is None:
        last = F.struct(F.col("finished_at").isNull(), "started_at", "run_id")
        run_id = TableSet(spark, tables).harvest_runs.agg(F.max(last)).first()[0]["run_id"]
    return resume_harvest(spark, tables, run_id, catalog_location or scratch_location(spark, "catalog"),
                          log_location or scratch_location(spark, "commit_log"),
                          status_location or scratch_location(spark, "run_status"))
