"""Per-run harvest progress while pages stream in.

Each micro-batch appends the outcome of its pages (usable or failure kind,
item count, request) to an outcomes log, then recomputes the totals of the
runs it touched from that log and writes them. The current progress of a
run is its latest totals; runs without pages yet show zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from coursefold.operators import pages as P
from coursefold.session import scratch_location
from coursefold.sources.tables import TableSet
from coursefold.streaming.common import (latest_per_key, read_batches, run_to_end, write_batch)
from coursefold.streaming.harvest_pages import page_stream

OUTCOMES = ("feed string, page_id long, run_id long, category_slug string, "
            "request_offset long, usable boolean, n_items int, fetched_at timestamp")
TOTALS = ("run_id long, feed string, usable_pages long, failed_pages long, records long, "
          "last_fetched_at timestamp")
VALUES = ["usable_pages", "failed_pages", "records", "last_fetched_at"]


def outcomes_of(pages: DataFrame) -> DataFrame:
    return P.parse_pages(pages).select(
        "feed", "page_id", "run_id", "category_slug", "request_offset", "usable",
        F.size("items").cast("int").alias("n_items"), "fetched_at")


def totals(outcomes: DataFrame) -> DataFrame:
    """Usable pages (one per request), failed page ids, records and last fetch per run and feed."""
    pages = outcomes.dropDuplicates(["feed", "page_id"])
    latest = Window.partitionBy(*P.REQUEST_KEY)
    order = F.struct("fetched_at", "page_id")
    usable = pages.filter("usable")
    kept = (usable.withColumn("_win", F.max(order).over(latest)).filter(F.col("_win") == order)
            .groupBy("run_id", "feed").agg(F.count(F.lit(1)).alias("usable_pages"),
                                           F.sum("n_items").alias("records")))
    everything = pages.groupBy("run_id", "feed").agg(
        F.count(F.when(~F.col("usable"), 1)).alias("failed_pages"),
        F.max("fetched_at").alias("last_fetched_at"))
    return (everything.join(kept, ["run_id", "feed"], "left")
            .select("run_id", "feed", F.coalesce("usable_pages", F.lit(0)).alias("usable_pages"),
                    "failed_pages", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    "last_fetched_at"))


def start(spark: SparkSession, folder: str, outcomes_location: str, totals_location: str,
          checkpoint: str, max_files_per_trigger: int | None = None):
    def process(batch: DataFrame, batch_id: int) -> None:
        # the log is partitioned by run, so recomputing the touched runs
        # reads only their folders
        write_batch(outcomes_of(batch), outcomes_location, batch_id, partition_by=("run_id",))
        touched = batch.select("run_id").distinct()
        log = read_batches(spark, outcomes_location, OUTCOMES).drop("batch_id")
        write_batch(totals(log.join(touched, "run_id", "left_semi")), totals_location, batch_id)

    return (page_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
            .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_progress(spark: SparkSession, totals_location: str, runs: DataFrame) -> DataFrame:
    current = latest_per_key(read_batches(spark, totals_location, TOTALS),
                             ["run_id", "feed"], VALUES)
    base = runs.select("run_id", F.explode(F.array(F.lit(P.COURSE), F.lit(P.SUBJECT))).alias("feed"))
    return (base.join(current, ["run_id", "feed"], "left")
                .select("run_id", "feed",
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("usable_pages", "failed_pages", "records")],
                        "last_fetched_at"))


def stream_harvest_run_progress(spark: SparkSession, tables: str) -> DataFrame:
    outcomes = scratch_location(spark, "page_outcomes")
    totals_location = scratch_location(spark, "run_totals")
    checkpoint = scratch_location(spark, "run_progress_ckpt")
    run_to_end(start(spark, tables, outcomes, totals_location, checkpoint))
    return read_progress(spark, totals_location, TableSet(spark, tables).harvest_runs)
