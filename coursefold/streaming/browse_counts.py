"""Hourly browse request counts from the request log read as a stream.

Each micro-batch appends what it adds to every hour, so a row counts however
late it comes and no state is kept between batches. An hour is finished once
a request 48 hours past its end was seen; finished hours are appended to an
output table of their own, and again with new counts if a late row changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursefold.session import scratch_location
from coursefold.streaming.common import (latest_per_key, read_batches, run_to_end,
                                         stream_table, write_batch)

COUNTS = "window_start timestamp, requests long, searches long"
ADDED = f"{COUNTS}, latest timestamp"


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests, those with a search, and the latest request time of each hour."""
    return (requests.groupBy(F.window("requested_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("search") != "", 1)).alias("searches"),
                 F.max("requested_at").alias("latest")))


def start(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
          max_files_per_trigger: int | None = None, lateness: str = "48 hours"):
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_counts(batch), f"{output}/added", batch_id)
        counts = read_counts(spark, output)
        seen = read_batches(spark, f"{output}/added", ADDED).agg(F.max("latest").alias("seen"))
        ended = F.expr(f"window_start + interval 1 hour + interval {lateness} <= seen")
        finished = counts.join(F.broadcast(seen), ended, "left_semi")  # one row
        write_batch(finished.exceptAll(read_finished(spark, output, batch_id)),
                    f"{output}/finished", batch_id)

    stream = stream_table(spark, source_folder, "browse_requests", max_files_per_trigger)
    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """All hours with requests so far, unfinished ones included."""
    return (read_batches(spark, f"{output}/added", ADDED).groupBy("window_start")
            .agg(F.sum("requests").alias("requests"), F.sum("searches").alias("searches")))


def read_finished(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The latest counts of the finished hours, as appended ahead of batch ``before``."""
    rows = read_batches(spark, f"{output}/finished", COUNTS)
    return latest_per_key(rows if before is None else rows.filter(F.col("batch_id") < before),
                          ["window_start"], ["requests", "searches"])


def stream_browse_request_counts(spark: SparkSession, tables: str, output: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    output = output or scratch_location(spark, "hourly_browse_counts")
    checkpoint = checkpoint or scratch_location(spark, "hourly_browse_counts_ckpt")
    run_to_end(start(spark, tables, output, checkpoint))
    return read_counts(spark, output)
