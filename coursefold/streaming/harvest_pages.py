"""Land feed pages as a stream and keep the catalog records of the winning pages.

Pages of both feeds arrive in any order, repeated and however late. Each
micro-batch parses its usable pages and appends to a log one row for each
page, also for one without items, and one for each record. The catalog then
takes over the runs that have new pages: for every request only its latest
usable page counts, so a retry replaces an earlier page's records, even by
none, and a page that was stored twice counts once. Records of other runs stay
in the files they are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from coursefold.operators import pages as P
from coursefold.operators.joins import join_checked
from coursefold.operators.records import normalize_items, record_id
from coursefold.schemas import RECORD_COLUMNS
from coursefold.session import cut_lineage, scratch_location
from coursefold.sources.tables import TableSet, read_groups, replace_groups
from coursefold.streaming.common import read_batches, run_to_end, stream_table, write_batch

LOG = ("feed string, run_id long, category_slug string, request_offset long, page_id long, "
       "fetched_at timestamp, pos int, _id string, title string, description string, "
       "category string, language string, level string, source_name string, link string, "
       "last_updated timestamp")

OUT_COLUMNS = ["_id", "run_id", "page_id", *RECORD_COLUMNS]

#: Stored records: those of one run change together. ``last_batch`` is the run's newest in the log.
STORED = ("_id string, run_id long, page_id long, title string, description string, category string, "
          "language string, level string, source_name string, link string, last_updated timestamp, "
          "run string, last_batch long")


def page_stream(spark: SparkSession, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Both page tables as one stream, repeated pages included."""
    course = stream_table(spark, folder, "course_pages", max_files_per_trigger)
    subject = stream_table(spark, folder, "subject_pages", max_files_per_trigger)
    return P.unify_pages(course, subject)


def batch_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """A row for each usable page of one micro-batch (``pos`` -1), and its records."""
    usable = P.parse_pages(pages).filter("usable").withColumn("n_items", F.size("items"))
    items = P.flatten_items(usable)
    page = ["feed", "run_id", "category_slug", "request_offset", "page_id", "fetched_at"]
    records = normalize_items(items, runs).withColumn("_id", record_id()).select(
        *page, "pos", "_id", *RECORD_COLUMNS)
    return usable.select(*page, F.lit(-1).alias("pos")).unionByName(records, allowMissingColumns=True)


def current_records(log: DataFrame) -> DataFrame:
    """Merge-on-read: the records of each request's latest usable page, once per page position."""
    rows = log.dropDuplicates(["feed", "page_id", "pos"])
    winner = Window.partitionBy(*P.REQUEST_KEY)
    order = F.struct("fetched_at", "page_id")
    return (rows.withColumn("_win", F.max(order).over(winner))
                .filter((F.col("_win") == order) & (F.col("pos") >= 0)).select(*OUT_COLUMNS))


def update_catalog(spark: SparkSession, log_location: str, catalog_location: str) -> DataFrame:
    """Store the current records of all runs that have newer pages in the log; returns the catalog.

    Safe to repeat, also after a stop between the log and the catalog.
    """
    log = read_batches(spark, log_location, LOG).withColumn(
        "run", F.coalesce(F.col("run_id").cast("string"), F.lit("none")))
    stored = read_groups(spark, catalog_location, STORED, "run").select("run", "last_batch").distinct()
    behind = cut_lineage(log.groupBy("run").agg(F.max("batch_id").alias("last_batch"))
                         .join(stored, ["run", "last_batch"], "left_anti"))
    if not behind.isEmpty():
        # one row for each run; a shuffle by run would send all records of a run to one task
        records = current_records(join_checked(log, behind, "run", "left_semi")).withColumn(
            "run", F.coalesce(F.col("run_id").cast("string"), F.lit("none")))
        replace_groups(join_checked(records, behind, "run"), catalog_location, "run", behind)
    return read_groups(spark, catalog_location, STORED, "run").select(*OUT_COLUMNS)


def start(spark: SparkSession, folder: str, runs: DataFrame, log_location: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_records(batch, runs), log_location, batch_id)

    return (page_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
            .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_harvest_pages(spark: SparkSession, tables: str, log_location: str | None = None,
                         checkpoint: str | None = None, catalog_location: str | None = None) -> DataFrame:
    """Take in all pages that have landed and return the catalog as it is stored then.

    Given the same locations again, only pages that landed since are read.
    """
    log_location = log_location or scratch_location(spark, "harvest_records_log")
    checkpoint = checkpoint or scratch_location(spark, "harvest_records_ckpt")
    runs = TableSet(spark, tables).harvest_runs
    run_to_end(start(spark, tables, runs, log_location, checkpoint))
    return update_catalog(spark, log_location,
                          catalog_location or scratch_location(spark, "harvest_records"))
