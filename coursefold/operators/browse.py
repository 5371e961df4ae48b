"""Browse operators: request parameters, title search, facet filters, counts, pages.

The service answers one request at a time with a collection scan. Here the
whole request log is answered in one job: requests are reduced to their
distinct filters, each distinct filter is evaluated once against the
catalog, and requests then pick their page from the shared match list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursefold.functions.text import integer_prefix
from coursefold.operators.joins import join_checked, null_safe_join
from coursefold.session import cut_lineage

DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 20
FACETS = ["category", "level", "language", "source_name"]
SHARED_BY = 1000          # requests for the same page that share one copy of it
RANGE_ROWS = 2048         # catalog rows in an id range, and positions in a block of pages


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_facet(value) -> Column:
    """A facet value that filters: not null, not empty, not 'All'; else null."""
    v = _col(value)
    return F.when(v.isNotNull() & (v != "") & (v != "All"), v)


def active_search(value) -> Column:
    v = _col(value)
    return F.when(v.isNotNull() & (v != ""), v)


def pattern_is_valid(pattern) -> Column:
    """True when ``pattern`` compiles as a Java regular expression (checked JVM-side)."""
    return F.expr(f"try_reflect('java.util.regex.Pattern', 'compile', {pattern})").isNotNull()


def title_matches(title, pattern) -> Column:
    """Unanchored match of a Java regex on the title, ignoring case by Unicode rules."""
    return F.regexp_like(_col(title), F.concat(F.lit("(?iu)"), _col(pattern)))


def parse_params(requests: DataFrame) -> DataFrame:
    """Add ``page``, ``page_size`` (defaults for null, non-numeric and 0) and ``status``
    (400 for a negative value, else 200)."""
    page = integer_prefix("page_param")
    size = integer_prefix("limit_param")
    return (requests
            .withColumn("page", F.when(page.isNull() | (page == 0), F.lit(DEFAULT_PAGE).cast("long"))
                        .otherwise(page))
            .withColumn("page_size", F.when(size.isNull() | (size == 0),
                                            F.lit(DEFAULT_PAGE_SIZE).cast("long")).otherwise(size))
            .withColumn("status", F.when((F.col("page") < 0) | (F.col("page_size") < 0), 400)
                        .otherwise(200).cast("int")))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Parse parameters, normalize the filter and set the final status and error reason.

    Adds ``f_search`` and ``f_<facet>`` (null when inactive), ``status`` (400,
    500 for a search that is not a valid pattern, else 200) and ``reason``.
    """
    parsed = parse_params(requests)
    parsed = parsed.withColumn("f_search", active_search("search"))
    for c in FACETS:
        parsed = parsed.withColumn(f"f_{c}", active_facet(c))
    reason = (F.when(F.col("page") < 0, "negative_page")
               .when(F.col("page_size") < 0, "negative_page_size")
               .when(F.col("f_search").isNotNull() & ~pattern_is_valid("f_search"), "bad_pattern"))
    return (parsed.withColumn("reason", reason)
                  .withColumn("status", F.when(F.col("reason") == "bad_pattern", 500)
                              .otherwise(F.col("status")).cast("int")))


FILTER_COLS = ["f_search"] + [f"f_{c}" for c in FACETS]


def _mask(cols) -> Column:
    bits = [F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(cols)]
    out = bits[0]
    for b in bits[1:]:
        out = out + b
    return out


def pattern_hits(patterns: DataFrame, titles: DataFrame, tiles: int) -> DataFrame:
    """``(f_search, title)`` for every distinct pattern and distinct title it matches.

    A regular expression has no index, so every pattern meets every title
    once. Titles are hashed into ``tiles`` groups and each pattern is sent to
    every group: one task tests all patterns against its share of titles,
    and only the hits leave it.
    """
    tiled_titles = titles.withColumn("_tile", F.pmod(F.xxhash64("title"), F.lit(tiles)))
    tiled_patterns = patterns.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))
    pairs = tiled_patterns.join(tiled_titles, "_tile")
    return pairs.filter(title_matches("title", "f_search")).select("f_search", "title")


def by_facets_in_use(rows: DataFrame, masks: list[int]) -> DataFrame:
    """Each row once for every combination of facets that some filter uses (at most 16).

    Facets outside the combination are null, so one equality on all of them finds the filter.
    """
    facets = [F.struct(F.lit(m).alias("_mask"), *(
        (F.col(c) if m & (1 << i) else F.lit(None).cast("string")).alias(f"f_{c}")
        for i, c in enumerate(FACETS))) for m in masks]
    others = [c for c in rows.columns if c not in FACETS]
    return rows.select(*others, F.explode(F.array(*facets)).alias("_v")).select(*others, "_v.*")


def in_id_ranges(catalog: DataFrame) -> DataFrame:
    """The columns that filters use, with a ``_range`` that rises with ``_id``: about ``RANGE_ROWS`` rows each."""
    rows = (catalog.select("_id", "title", *FACETS).repartitionByRange("_id").sortWithinPartitions("_id")
            .withColumn("_range", F.floor(F.monotonically_increasing_id() / RANGE_ROWS)))
    return cut_lineage(rows)


def count_by_range(filters: DataFrame, rows: DataFrame, hits: DataFrame, masks: list[int]) -> DataFrame:
    """``(filter columns..., _range, n, before)``: matches in each range, and in all earlier ones.

    Rows are counted by search, facets and range before they meet the filters.
    """
    by = ["f_search", *FACETS, "_range"]
    found = (rows.withColumn("f_search", F.lit(None).cast("string")).select(*by)
             .unionByName(rows.join(hits, "title").select(*by)).groupBy(*by).agg(F.count("*").alias("n")))
    keys = ["_mask", *FILTER_COLS]
    counted = (by_facets_in_use(found, masks).groupBy(*keys, "_range").agg(F.sum("n").alias("n")))
    earlier = Window.partitionBy(*FILTER_COLS).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return null_safe_join(filters, counted, keys).select(*FILTER_COLS, "_range", "n").withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def _blocks(first: Column, last: Column) -> Column:
    """The blocks of positions from ``first`` to ``last``."""
    return F.explode(F.sequence(F.floor((first - 1) / RANGE_ROWS), F.floor((last - 1) / RANGE_ROWS))).alias("_block")


def number_matches(wanted: DataFrame, counts: DataFrame, filters: DataFrame, rows: DataFrame, hits: DataFrame,
                   masks: list[int]) -> DataFrame:
    """``(filter columns..., _id, position)`` in the id ranges that hold wanted positions, and no others."""
    end = F.col("before") + F.col("n")
    placed = counts.select(*FILTER_COLS, "_range", "before", end.alias("end"), _blocks(F.col("before") + 1, end))
    asked = (null_safe_join(placed, wanted.select(*FILTER_COLS, "_block", "_lo", "_hi").distinct(),
                            [*FILTER_COLS, "_block"])
             .filter("_lo <= end and _hi > before").select(*FILTER_COLS, "_range", "before").distinct())
    asked = null_safe_join(asked, filters, FILTER_COLS)
    matches = null_safe_join(by_facets_in_use(rows, masks), asked, ["_mask", "_range", *(f"f_{c}" for c in FACETS)])
    found = join_checked(matches, hits.withColumn("_hit", F.lit(True)), ["f_search", "title"], "left").filter(
        F.col("f_search").isNull() | F.col("_hit"))
    inside = Window.partitionBy(*FILTER_COLS, "_range").orderBy("_id")
    return found.select(*FILTER_COLS, "_id", (F.col("before") + F.row_number().over(inside)).alias("position"))


def share_pages(requests: DataFrame) -> DataFrame:
    """Add ``page_of``: the request whose page this one shares, as both ask for the same positions.

    Pages are made once for up to ``SHARED_BY`` requests, so that answers to a very common
    request don't all come from one task.
    """
    same = [*FILTER_COLS, "_lo", "_hi"]
    in_order = Window.partitionBy(*same).orderBy("request_id")
    return (requests.withColumn("_share", F.floor((F.row_number().over(in_order) - 1) / SHARED_BY))
            .withColumn("page_of", F.min("request_id").over(Window.partitionBy(*same, "_share")))
            .drop("_share"))


class CountedRequests:
    """A request log with the number of matches of every request that can be answered.

    Matches are only counted, by range of ids, so no list of all matches is made.
    """

    def __init__(self, requests: DataFrame, catalog: DataFrame):
        self.all = cut_lineage(classify_requests(requests).select(
            "request_id", "status", "page", "page_size", *FILTER_COLS))
        ok = self.all.filter(F.col("status") == 200)
        self.filters = cut_lineage(ok.select(*FILTER_COLS).distinct().withColumn(
            "_mask", _mask([f"f_{c}" for c in FACETS])))
        self.masks = sorted(r[0] for r in self.filters.select("_mask").distinct().collect()) or [0]
        self.rows = in_id_ranges(catalog)
        self.hits = cut_lineage(pattern_hits(
            self.filters.select("f_search").filter(F.col("f_search").isNotNull()).distinct(),
            self.rows.select("title").filter(F.col("title").isNotNull()).distinct(),
            int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        self.counts = cut_lineage(count_by_range(self.filters, self.rows, self.hits, self.masks))
        totals = self.counts.groupBy(*FILTER_COLS).agg(F.sum("n").alias("total"))
        self.answered = null_safe_join(ok.drop("status"), totals, FILTER_COLS, "left").withColumn(
            "total", F.coalesce("total", F.lit(0)).cast("long"))


def browse(requests: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer every request: ``(answers, page_rows)``.

    ``answers``: request_id, status, page, page_size, total, total_pages, ids
    (null totals and ids for 400 and 500), and page_of, the request that stands
    for all that share its page. ``page_rows``: page_of, idx, _id for the ids
    of each page (idx is the 0-based order on the page).

    Only the ranges of ids that hold a page are read again and numbered.
    """
    log = CountedRequests(requests, catalog)
    first = F.try_add(F.try_multiply(F.col("page") - 1, F.col("page_size")), F.lit(1))
    last = F.least(F.try_multiply(F.col("page"), F.col("page_size")), F.col("total"))
    req = log.all
    with_total = cut_lineage(share_pages(log.answered.withColumn("_lo", first).withColumn("_hi", last)))
    wanted = (with_total.filter("request_id = page_of and _lo <= _hi")
              .select("page_of", *FILTER_COLS, "_lo", "_hi", _blocks(F.col("_lo"), F.col("_hi"))))
    positioned = number_matches(wanted, log.counts, log.filters, log.rows, log.hits, log.masks).withColumn(
        "_block", F.floor((F.col("position") - 1) / RANGE_ROWS))
    page_rows = cut_lineage(null_safe_join(wanted, positioned, [*FILTER_COLS, "_block"])
                            .filter(F.col("position").between(F.col("_lo"), F.col("_hi")))
                            .select("page_of", (F.col("position") - F.col("_lo")).cast("int").alias("idx"), "_id"))
    ids = page_rows.groupBy("page_of").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("idx", "_id"))), lambda e: e["_id"])
        .alias("ids"))
    answered = (with_total.join(ids, "page_of", "left")
                .select("request_id", "page_of", "total",
                        F.when(F.col("total") == 0, F.lit(0).cast("long"))
                         .otherwise(F.ceil(F.col("total") / F.col("page_size"))).cast("long")
                         .alias("total_pages"),
                        F.coalesce("ids", F.array().cast("array<string>")).alias("ids")))
    answers = (req.select("request_id", "status", "page", "page_size")
                  .join(answered, "request_id", "left")
                  .select("request_id", "status", "page", "page_size", "total", "total_pages",
                          "ids", "page_of"))
    return answers, page_rows
