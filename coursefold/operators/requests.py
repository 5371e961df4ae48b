"""Request tables of a harvest: the pages each feed should be asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_SUBJECT_MAX_OFFSET = 1000


def probe_total(probe_status="probe_status", probe_body="probe_body"):
    """``paging.total`` of a usable probe (missing total counts as 0); null for a failed probe."""
    parsed = F.try_parse_json(F.col(probe_body))
    total = F.coalesce(F.try_variant_get(parsed, "$.paging.total", "bigint"), F.lit(0))
    return F.when((F.col(probe_status) == 200) & parsed.isNotNull(), total)


def course_requests(runs: DataFrame) -> DataFrame:
    """One row per run and page offset of the course feed: 0, page_size, ... below total."""
    total = probe_total()
    step = F.col("page_size").cast("long")
    return (runs.withColumn("_total", total)
                .filter((F.col("_total") > 0) & (step > 0))
                .select("run_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_total") - 1,
                                                       step)).alias("request_offset"),
                        "page_size"))


def subject_requests(runs: DataFrame, subjects: DataFrame,
                     default_max_offset: int = DEFAULT_SUBJECT_MAX_OFFSET) -> DataFrame:
    """Every enabled subject crossed with every page offset of each run.

    The subject list is a small fixed table; it is folded into one array row
    so each run row expands it locally (a one-row broadcast, no shuffle).
    """
    slugs = subjects.filter(F.col("enabled")).agg(F.collect_list("slug").alias("_slugs"))
    end = F.coalesce(F.col("subject_max_offset"), F.lit(default_max_offset).cast("long"))
    step = F.col("page_size").cast("long")
    grid = (runs.filter((step > 0) & (end > 0))
                .crossJoin(F.broadcast(slugs))
                .select("run_id", F.explode("_slugs").alias("category_slug"),
                        F.sequence(F.lit(0).cast("long"), end - 1, step).alias("_offs")))
    return grid.select("run_id", "category_slug", F.explode("_offs").alias("offset_val"))
