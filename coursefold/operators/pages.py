"""Raw feed pages: one frame for both feeds, parsing, usability and failure kinds.

A page is *usable* when its status is 200 and its body parses as a JSON
object holding the feed's item array (``elements`` for courses, ``works`` for
subjects), possibly empty. Bodies are parsed once into VARIANT values, which
keep the difference between a missing key and an explicit JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

COURSE, SUBJECT = "course", "subject"
ITEM_ARRAY = {COURSE: "elements", SUBJECT: "works"}
REQUEST_KEY = ["run_id", "feed", "category_slug", "request_offset"]


def unify_pages(course_pages: DataFrame | None, subject_pages: DataFrame | None) -> DataFrame:
    """Both page tables as one frame keyed by ``(feed, page_id)``.

    Columns: feed, page_id, run_id, category_slug (null for courses),
    request_offset, status, body, error, fetched_at.
    """
    frames = []
    if course_pages is not None:
        frames.append(course_pages.select(
            F.lit(COURSE).alias("feed"), "page_id", "run_id",
            F.lit(None).cast("string").alias("category_slug"), "request_offset", "status",
            "body", "error", "fetched_at"))
    if subject_pages is not None:
        frames.append(subject_pages.select(
            F.lit(SUBJECT).alias("feed"), "page_id", "run_id", "category_slug",
            F.col("offset_val").alias("request_offset"), "status", "body", "error",
            "fetched_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _items_of(parsed: Column, feed: Column) -> Column:
    return (F.when(feed == COURSE, F.try_variant_get(parsed, "$.elements", "array<variant>"))
             .otherwise(F.try_variant_get(parsed, "$.works", "array<variant>")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``items`` (array<variant>, null unless the body holds the item array),
    ``usable`` and the failure ``kind`` (null for usable pages)."""
    parsed = F.try_parse_json(F.col("body"))
    return (pages.withColumn("_parsed", parsed)
                 .withColumn("items", _items_of(F.col("_parsed"), F.col("feed")))
                 .withColumn("kind", F.when(F.col("status").isNull(), F.lit("no_response"))
                             .when(F.col("status") != 200,
                                   F.concat(F.lit("http_"), F.col("status").cast("string")))
                             .when(F.col("_parsed").isNull(), F.lit("bad_body"))
                             .when(F.col("items").isNull(), F.lit("no_items")))
                 .withColumn("usable", F.col("kind").isNull())
                 .drop("_parsed"))


def kept_pages(pages: DataFrame) -> DataFrame:
    """One usable page per request: the latest fetched, ties to the larger page_id.

    Repeated rows of one page_id are exact copies, so picking one row per
    request also removes them; a request has only a handful of pages, so
    the window groups stay small.
    """
    usable = parse_pages(pages).filter("usable")
    w = Window.partitionBy(*REQUEST_KEY).orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return (usable.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
                  .drop("_rn", "body", "usable", "kind")
                  .withColumn("n_items", F.size("items").cast("int")))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """One row per distinct page (body dropped): request key, status, kind, usable, fetched_at."""
    return (parse_pages(pages)
            .select("feed", "page_id", *[c for c in REQUEST_KEY if c != "feed"], "status",
                    "kind", "usable", "fetched_at")
            .dropDuplicates(["feed", "page_id"]))


def flatten_items(kept: DataFrame) -> DataFrame:
    """One row per element of each kept page's item array, with its 0-based position."""
    return (kept.select("feed", "page_id", "run_id", "category_slug", "request_offset",
                        "fetched_at", F.posexplode("items").alias("pos", "item"))
                .withColumn("pos", F.col("pos").cast("int"))
                .withColumn("item_json", F.to_json("item")))
