"""Harvest job: stored feed pages -> unified catalog records -> catalog.

The pages of both feeds are landed raw (see :mod:`coursefold.sources.feeds`
for the fetchers); everything here runs over those stored pages, so a
harvest can be replayed, resumed and audited without calling the feeds again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursefold.operators import pages as P
from coursefold.operators.joins import null_safe_join
from coursefold.operators.records import COURSE_BASE, WORK_BASE, normalize_items, record_id
from coursefold.operators.requests import course_requests, subject_requests
from coursefold.schemas import CATALOG, CATALOG_COLUMNS, RECORD_COLUMNS
from coursefold.sources.feeds import COURSE_LINKS, WORK_LINKS
from coursefold.sources.tables import TableSet, append_table, read_table
from coursefold.session import cut_lineage, scratch_location


# ---------------------------------------------------------------- DataFrame level

def all_pages(t: TableSet, run_id: int | None = None) -> DataFrame:
    pages = P.unify_pages(t.course_pages, t.subject_pages)
    if run_id is not None:
        pages = pages.filter(F.col("run_id") == F.lit(run_id))
    return pages


def harvested_records(pages: DataFrame, runs: DataFrame, course_base: str = COURSE_BASE,
                      work_base: str = WORK_BASE) -> DataFrame:
    """Unified records with ids, page keys and feed for the usable pages in ``pages``."""
    items = P.flatten_items(P.kept_pages(pages))
    records = normalize_items(items, runs, course_base, work_base)
    return records.withColumn("_id", record_id())


def append_records(records: DataFrame, catalog_location: str) -> DataFrame:
    """Append harvested records to the catalog, without a duplicate check, and return them.

    The records are computed once, for the write and the caller. A failed
    write raises.
    """
    records = cut_lineage(records.select("_id", *RECORD_COLUMNS))
    append_table(records.withColumn("rate", F.lit(None).cast("double")).select(*CATALOG_COLUMNS),
                 catalog_location)
    return records


def resolve_run_id(spark: SparkSession, t: TableSet, run_id: int | None) -> int:
    """The given run, or by default the latest one (a single scalar from the runs table)."""
    if run_id is not None:
        return run_id
    return t.harvest_runs.agg(F.max("run_id")).head()[0]


# ---------------------------------------------------------------- jobs over a table folder

def drop_failed_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Usable pages, one per request (latest fetch wins), repeats and failures dropped."""
    t = TableSet(spark, tables)
    return P.kept_pages(all_pages(t)).select(
        "page_id", "feed", "run_id", "category_slug", "request_offset", "n_items", "fetched_at")


def flatten_course_items(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(P.unify_pages(t.course_pages, None)))
    return items.select("page_id", "run_id", "request_offset", "pos", "item_json")


def flatten_subject_works(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(P.unify_pages(None, t.subject_pages)))
    return items.select("page_id", "run_id", "category_slug",
                        F.col("request_offset").alias("offset_val"), "pos", "item_json")


def normalize_course_items(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(P.unify_pages(t.course_pages, None)))
    return normalize_items(items, t.harvest_runs).select("page_id", "pos", *RECORD_COLUMNS)


def normalize_subject_works(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(P.unify_pages(None, t.subject_pages)))
    return normalize_items(items, t.harvest_runs).select("page_id", "pos", *RECORD_COLUMNS)


def union_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Every normalized record of both feeds and all runs, duplicates kept."""
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(all_pages(t)))
    return normalize_items(items, t.harvest_runs).select("feed", "page_id", "pos", *RECORD_COLUMNS)


def assign_catalog_ids(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return harvested_records(all_pages(t), t.harvest_runs).select("feed", "page_id", "pos", "_id")


def run_records(t: TableSet, run_id: int, course_base: str = COURSE_BASE,
                work_base: str = WORK_BASE) -> DataFrame:
    """Records one run contributes to the catalog: both feeds, ids attached.

    Failed, unparseable and empty pages yield nothing and never stop the job;
    a dead feed leaves the other feed's records intact.
    """
    return harvested_records(all_pages(t, run_id), t.harvest_runs, course_base, work_base).select(
        "_id", *RECORD_COLUMNS)


def harvest_catalog(spark: SparkSession, tables: str, run_id: int | None = None,
                    catalog_location: str | None = None, course_base: str = COURSE_BASE,
                    work_base: str = WORK_BASE) -> DataFrame:
    """Append one run's records to the catalog at ``catalog_location`` and return them.

    Without a location they go to a new table in the work folder, so the
    stored catalog stays as it is. Links start with the two bases.
    """
    t = TableSet(spark, tables)
    run = resolve_run_id(spark, t, run_id)
    return append_records(run_records(t, run, course_base, work_base),
                          catalog_location or scratch_location(spark, "harvest"))


def catalog_append(spark: SparkSession, tables: str, run_id: int | None = None,
                   catalog_location: str | None = None) -> DataFrame:
    """Append one run's records to the catalog table (no duplicate check) and read it back.

    Without ``catalog_location`` the stored catalog is first copied to a fresh
    location in the work folder, so the source tables stay untouched.
    """
    t = TableSet(spark, tables)
    if catalog_location is None:
        catalog_location = scratch_location(spark, "catalog")
        append_table(t.catalog, catalog_location)
    harvest_catalog(spark, tables, run_id, catalog_location)
    return read_table(spark, catalog_location, CATALOG)


def course_page_offsets(spark: SparkSession, tables: str) -> DataFrame:
    return course_requests(TableSet(spark, tables).harvest_runs)


def subject_request_grid(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    return subject_requests(t.harvest_runs, t.subjects)


def subject_labels(spark: SparkSession, tables: str) -> DataFrame:
    from coursefold.functions.text import slug_to_label
    return TableSet(spark, tables).subjects.select("slug", slug_to_label("slug").alias("label"),
                                                   "enabled")


def _all_requests(t: TableSet) -> DataFrame:
    course = course_requests(t.harvest_runs).select(
        "run_id", F.lit(P.COURSE).alias("feed"), F.lit(None).cast("string").alias("category_slug"),
        "request_offset")
    subject = subject_requests(t.harvest_runs, t.subjects).select(
        "run_id", F.lit(P.SUBJECT).alias("feed"), "category_slug",
        F.col("offset_val").alias("request_offset"))
    return course.unionByName(subject)


def _request_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return null_safe_join(left, right, P.REQUEST_KEY, how)


def _request_stats(pages: DataFrame) -> DataFrame:
    outcomes = P.page_outcomes(pages)
    return outcomes.groupBy(*P.REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "page_id", "status")).alias("_last"),
        F.max(F.col("usable").cast("int")).alias("_has_usable"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("_last_ok_at"))


def missing_page_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests of each run with no usable page yet: the retry list."""
    t = TableSet(spark, tables)
    stats = _request_stats(all_pages(t))
    joined = _request_join(_all_requests(t), stats, "left")
    return (joined.filter(F.coalesce(F.col("_has_usable"), F.lit(0)) == 0)
                  .select("run_id", "feed", "category_slug", "request_offset",
                          F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                          F.col("_last.status").alias("last_status")))


def failed_page_report(spark: SparkSession, tables: str) -> DataFrame:
    """Failed fetches per run, feed and kind, and how many of them a later retry fixed."""
    t = TableSet(spark, tables)
    outcomes = P.page_outcomes(all_pages(t))
    ok_at = (outcomes.filter("usable").groupBy(*P.REQUEST_KEY)
             .agg(F.max("fetched_at").alias("_last_ok_at")))
    failed = _request_join(outcomes.filter(~F.col("usable")), ok_at, "left")
    return failed.groupBy("run_id", "feed", "kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("_last_ok_at") > F.col("fetched_at"), 1)).alias("retried_ok"))


def _feeds_per_run(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", F.explode(F.array(F.lit(P.COURSE), F.lit(P.SUBJECT))).alias("feed"))


def harvest_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and feed: requests, usable, failed and missing pages, records, finished."""
    t = TableSet(spark, tables)
    runs = t.harvest_runs
    pages = all_pages(t)
    requests = _all_requests(t)
    stats = _request_stats(pages)
    per_request = _request_join(requests, stats, "left")
    req_agg = per_request.groupBy("run_id", "feed").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.coalesce("_has_usable", F.lit(0)) == 0, 1)).alias("missing"))
    kept = P.kept_pages(pages).groupBy("run_id", "feed").agg(
        F.count(F.lit(1)).alias("usable_pages"), F.sum("n_items").alias("records"))
    failed = (P.page_outcomes(pages).filter(~F.col("usable")).groupBy("run_id", "feed")
              .agg(F.count(F.lit(1)).alias("failed_pages")))
    base = _feeds_per_run(runs).join(runs.select("run_id", "finished_at"), "run_id")
    out = (base.join(req_agg, ["run_id", "feed"], "left").join(kept, ["run_id", "feed"], "left")
               .join(failed, ["run_id", "feed"], "left"))
    return out.select("run_id", "feed",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("requests", "usable_pages", "failed_pages", "missing", "records")],
                      F.col("finished_at").isNotNull().alias("finished"))


def empty_feed_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and feed: records yielded, and whether the course probe was usable.

    Without a usable probe no course page was asked for, so pages that a first
    attempt left behind count as no records.
    """
    t = TableSet(spark, tables)
    runs = t.harvest_runs
    records = (P.kept_pages(all_pages(t)).groupBy("run_id", "feed")
               .agg(F.sum("n_items").alias("records")))
    total = F.try_variant_get(F.try_parse_json("probe_body"), "$.paging.total", "bigint")
    probe_ok = (F.col("probe_status") == 200) & F.try_parse_json("probe_body").isNotNull() & (
        F.coalesce(total, F.lit(0)) > 0)
    base = _feeds_per_run(runs).join(
        runs.select("run_id", F.coalesce(probe_ok, F.lit(False)).alias("_probe_ok")), "run_id")
    return (base.join(records, ["run_id", "feed"], "left")
                .select("run_id", "feed",
                        F.when((F.col("feed") == P.COURSE) & ~F.col("_probe_ok"), 0)
                         .otherwise(F.coalesce("records", F.lit(0))).cast("long").alias("records"),
                        F.when(F.col("feed") == P.COURSE, F.col("_probe_ok")).alias("probe_ok")))


def items_on_several_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Course slugs listed on two or more kept pages of one run (a shifting listing)."""
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(P.unify_pages(t.course_pages, None)))
    slug_v = F.variant_get("item", "$.slug", "variant")
    slugs = items.select("run_id", "page_id", "request_offset",
                         F.when(F.schema_of_variant(slug_v) == "STRING",
                                F.try_variant_get(slug_v, "$", "string")).alias("slug"))
    return (slugs.filter(F.col("slug").isNotNull())
                 .groupBy("run_id", "slug")
                 .agg(F.count_distinct("page_id").alias("pages"),
                      F.array_sort(F.collect_set("request_offset")).alias("offsets"))
                 .filter(F.col("pages") >= 2))


def works_in_several_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """Works one run harvested under two or more requested subjects."""
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(P.unify_pages(None, t.subject_pages)))
    key_v = F.variant_get("item", "$.key", "variant")
    keys = items.select("run_id", "category_slug",
                        F.when(F.schema_of_variant(key_v) == "STRING",
                               F.try_variant_get(key_v, "$", "string")).alias("work_key"))
    return (keys.filter(F.col("work_key").isNotNull() & (F.col("work_key") != ""))
                .groupBy("run_id", "work_key")
                .agg(F.array_sort(F.collect_set("category_slug")).alias("slugs"))
                .filter(F.size("slugs") >= 2))


PROFILED_FIELDS = {P.COURSE: ["name", "slug", "description", "primaryLanguages", "domainTypes"],
                   P.SUBJECT: ["title", "key", "subject"]}


def page_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How often each item field is missing, JSON null or empty, per feed."""
    t = TableSet(spark, tables)
    items = P.flatten_items(P.kept_pages(all_pages(t)))

    def probes(fields):
        out = []
        for f in fields:
            v = F.variant_get("item", f"$.{f}", "variant")
            kind = F.schema_of_variant(v)
            empty = ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == "")) | (
                kind.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
            out.append(F.struct(F.lit(f).alias("field"), v.isNull().alias("missing"),
                                F.coalesce(F.is_variant_null(v), F.lit(False)).alias("null_value"),
                                F.coalesce(empty, F.lit(False)).alias("empty")))
        return F.array(*out)

    fields = (F.when(F.col("feed") == P.COURSE, probes(PROFILED_FIELDS[P.COURSE]))
               .otherwise(probes(PROFILED_FIELDS[P.SUBJECT])))
    exploded = items.select("feed", F.explode(fields).alias("p"))
    return exploded.groupBy("feed", F.col("p.field").alias("field")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("p.missing"), 1)).alias("missing"),
        F.count(F.when(F.col("p.null_value"), 1)).alias("null_value"),
        F.count(F.when(F.col("p.empty"), 1)).alias("empty"))


def harvest_from_feeds(spark: SparkSession, run_id: int, started_at, subjects: DataFrame,
                       pages_location: str, catalog_location: str, transport=None,
                       page_size: int = 100, subject_max_offset: int = 1000,
                       course_base: str = COURSE_LINKS, work_base: str = WORK_LINKS) -> DataFrame:
    """Whole harvest of one run against the live feeds.

    Probes the course feed for its total, builds the course offsets and the
    subject grid, fetches both feeds in parallel tasks and lands the raw
    pages (appended under ``pages_location``, page ids hashed from the request
    and fetch time), then normalizes the landed pages of the run and appends
    the records to the catalog. A failed probe or a dead feed yields no pages
    for that feed; the other feed still loads. Links lead to the public pages
    of both feeds unless other bases are given. Returns the run's records.
    """
    from coursefold.operators.requests import course_requests, subject_requests
    from coursefold.schemas import HARVEST_RUNS
    from coursefold.sources import feeds
    transport = transport or feeds.http_transport
    status, body = feeds.probe_total_body(transport)
    runs = spark.createDataFrame(
        [(run_id, started_at, None, page_size, status, body, subject_max_offset)], HARVEST_RUNS)
    requests = {P.COURSE: course_requests(runs),
                P.SUBJECT: subject_requests(runs, subjects).withColumnRenamed(
                    "offset_val", "request_offset")}
    for feed, per_task in ((P.COURSE, 2), (P.SUBJECT, 5)):
        n = requests[feed].count()
        if n == 0:
            continue
        fetched = feeds.fetch_pages(requests[feed], feed, max(1, n // per_task), page_size,
                                    transport=transport)
        page_id = F.abs(F.xxhash64("feed", "run_id", "category_slug", "request_offset",
                                   "fetched_at"))
        append_table(fetched.withColumn("page_id", page_id), pages_location)
    landed = read_table(spark, pages_location, feeds.PAGE_SCHEMA + ", page_id long")
    pages = landed.filter(F.col("run_id") == F.lit(run_id))
    return append_records(harvested_records(pages, runs, course_base, work_base), catalog_location)
