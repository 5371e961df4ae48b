"""Browse jobs: whole request logs answered in one pass, plus catalog listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from coursefold.functions.text import description_snippet as snippet_expr
from coursefold.operators import browse as B
from coursefold.operators.positions import seek_position
from coursefold.schemas import CATALOG_COLUMNS
from coursefold.sources.tables import TableSet


def parse_browse_params(spark: SparkSession, tables: str) -> DataFrame:
    return B.parse_params(TableSet(spark, tables).browse_requests).select(
        "request_id", "page", "page_size", "status")


def browse_request_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Requests the service rejects: negative page or size (400), bad pattern (500)."""
    req = B.classify_requests(TableSet(spark, tables).browse_requests)
    return req.filter(F.col("reason").isNotNull()).select("request_id", "status", "reason")


def browse_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every browse request: status, page, page size, match count, page count, page ids."""
    t = TableSet(spark, tables)
    answers, _ = B.browse(t.browse_requests, t.catalog)
    return answers.drop("page_of")


def count_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The number of matches of every request that can be answered; no page is made."""
    t = TableSet(spark, tables)
    return B.CountedRequests(t.browse_requests, t.catalog).answered.select("request_id", "total")


def page_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Full response per successful request: the page's records in order, plus totals."""
    t = TableSet(spark, tables)
    catalog = t.catalog
    answers, page_rows = B.browse(t.browse_requests, catalog)
    records = page_rows.join(catalog, "_id")
    record = F.struct(*[F.col(c) for c in CATALOG_COLUMNS])
    courses = records.groupBy("page_of").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("idx"), record.alias("r")))),
                    lambda e: e["r"]).alias("courses"))
    empty = F.array().cast(courses.schema["courses"].dataType)
    return (answers.filter(F.col("status") == 200).join(courses, "page_of", "left")
                   .select("request_id", F.coalesce("courses", empty).alias("courses"),
                           F.col("page").alias("current_page"), "total_pages",
                           F.col("total").alias("total_courses")))


def browse_call(spark: SparkSession, tables: str, search: str | None = "tion", category: str | None = None,
                level: str | None = None, language: str | None = "en", source_name: str | None = None,
                page: int | str | None = 1, limit: int | str | None = 20) -> DataFrame:
    """One browse call: one row with a page of matching records, in id order, and the totals.

    Filters are ANDed; null, '' or 'All' turns one off. ``page`` and ``limit`` may be text and are
    read as in the request log. A negative one or an invalid pattern is a ``ValueError``.
    """
    request = spark.range(1).select(*(F.lit(None if v is None else str(v)).cast("string").alias(c) for c, v in (
        ("page_param", page), ("limit_param", limit), ("search", search), ("category", category),
        ("level", level), ("language", language), ("source_name", source_name))))
    call = B.classify_requests(request).first()
    if call["reason"]:
        raise ValueError(f"the call can't be answered: {call['reason']}")
    page, limit = call["page"], call["page_size"]
    matches = TableSet(spark, tables).catalog
    for facet in B.FACETS:
        if call[f"f_{facet}"] is not None:
            matches = matches.filter(F.col(facet) == F.lit(call[f"f_{facet}"]))
    if call["f_search"] is not None:
        matches = matches.filter(B.title_matches("title", F.lit(call["f_search"])))
    total, skip = matches.count(), (page - 1) * limit
    rows = matches.limit(0)
    if skip < total:
        start, before = seek_position(matches, "_id", skip)
        rows = (matches.filter(F.col("_id") >= F.lit(start)).orderBy("_id")
                .offset(skip - before).limit(min(limit, total - skip)))
    return rows.agg(F.sort_array(F.collect_list(F.struct(*CATALOG_COLUMNS))).alias("courses")).select(
        "courses", F.lit(page).cast("long").alias("current_page"),
        F.lit(-(-total // limit)).cast("long").alias("total_pages"), F.lit(total).cast("long").alias("total_courses"))


def title_search(spark: SparkSession, tables: str, search: str = "tion") -> DataFrame:
    """Catalog rows whose title matches ``search`` (Java regex, case-insensitive)."""
    catalog = TableSet(spark, tables).catalog
    if search:
        catalog = catalog.filter(B.title_matches("title", F.lit(search)))
    return catalog.select("_id", "title")


def facet_filter(spark: SparkSession, tables: str, category: str | None = "General",
                 level: str | None = "Unknown", language: str | None = "en") -> DataFrame:
    """Catalog rows equal to every active facet; null, '' or 'All' turns a facet off."""
    catalog = TableSet(spark, tables).catalog
    for col, value in (("category", category), ("level", level), ("language", language)):
        if value not in (None, "", "All"):
            catalog = catalog.filter(F.col(col) == F.lit(value))
    return catalog.select("_id", "category", "level", "language")


def source_filter(spark: SparkSession, tables: str, source_name: str | None = "OpenLibrary") -> DataFrame:
    catalog = TableSet(spark, tables).catalog
    if source_name not in (None, "", "All"):
        catalog = catalog.filter(F.col("source_name") == F.lit(source_name))
    return catalog.select("_id", "source_name")


def paginate(spark: SparkSession, tables: str, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the whole catalog in ``_id`` order, with each row's global position."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    catalog = TableSet(spark, tables).catalog.select("_id")
    skip = (page - 1) * page_size
    start, before = seek_position(catalog, "_id", skip)
    rows = (catalog.filter(F.col("_id") >= F.lit(start)).orderBy("_id")
            .offset(skip - before).limit(page_size))
    return rows.select("_id", (F.row_number().over(Window.orderBy("_id")) + F.lit(skip))
                       .cast("long").alias("position"))


def distinct_categories(spark: SparkSession, tables: str) -> DataFrame:
    return TableSet(spark, tables).catalog.select("category").distinct()


def _unpivot(catalog: DataFrame, facets) -> DataFrame:
    return catalog.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in facets])).alias("f")
    ).select("f.facet", "f.value")


def distinct_facets(spark: SparkSession, tables: str) -> DataFrame:
    return _unpivot(TableSet(spark, tables).catalog, ["language", "level", "source_name"]).distinct()


def facet_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    return (_unpivot(TableSet(spark, tables).catalog, B.FACETS)
            .groupBy("facet", "value").agg(F.count(F.lit(1)).alias("rows")))


def card_view(spark: SparkSession, tables: str) -> DataFrame:
    return TableSet(spark, tables).catalog.select(
        "_id", F.upper("category").alias("category_label"), "title",
        snippet_expr("description").alias("snippet"), "source_name", "language")


def detail_view(spark: SparkSession, tables: str) -> DataFrame:
    return TableSet(spark, tables).catalog.select(
        "_id", "title", "description", "language", "source_name", "level", "link")


def description_snippet(spark: SparkSession, tables: str) -> DataFrame:
    return TableSet(spark, tables).catalog.select("_id", snippet_expr("description").alias("snippet"))


def search_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    req = TableSet(spark, tables).browse_requests
    return (req.filter(F.col("search").isNotNull() & (F.col("search") != ""))
               .groupBy("search").agg(F.count(F.lit(1)).alias("requests")))


def top_search_terms_approx(spark: SparkSession, tables: str, k: int = 20,
                            max_tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent search terms, from a frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_tracked`` counters per partition and
    merges the partial sketches, so memory stays bounded however many
    distinct terms the log holds; the count error is a small fraction of the
    number of requests with a term.
    """
    req = TableSet(spark, tables).browse_requests
    terms = req.filter(F.col("search").isNotNull() & (F.col("search") != ""))
    top = terms.agg(F.expr(f"approx_top_k(search, {int(k)}, {int(max_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("search"), F.col("t.count").cast("long").alias("est_requests"))


def zero_result_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Search terms whose valid requests all found nothing: gaps in the catalog.

    One row per search term (as sent) with at least one successful request
    and no match in any of them: requests, and the distinct facet filters
    it was combined with.
    """
    t = TableSet(spark, tables)
    ok = B.CountedRequests(t.browse_requests, t.catalog).answered.filter(F.col("f_search").isNotNull())
    return (ok.groupBy(F.col("f_search").alias("search"))
              .agg(F.count(F.lit(1)).alias("requests"), F.max("total").alias("_best"),
                   F.count_distinct(F.struct(*[f"f_{c}" for c in B.FACETS])).alias("filters"))
              .filter(F.col("_best") == 0).drop("_best"))
