"""Declared schemas of every stored table and of the unified catalog record."""

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eight columns every harvested record has, whatever feed it came from.
RECORD_FIELDS = [("title", S), ("description", S), ("category", S), ("language", S),
                 ("level", S), ("source_name", S), ("link", S), ("last_updated", TS)]
RECORD_COLUMNS = [n for n, _ in RECORD_FIELDS]

CATALOG = _struct(("_id", S), *RECORD_FIELDS, ("rate", D))
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

HARVEST_RECORD = _struct(("_id", S), *RECORD_FIELDS)

SUBJECTS = _struct(("slug", S), ("enabled", B), ("added_at", TS))

HARVEST_RUNS = _struct(("run_id", L), ("started_at", TS), ("finished_at", TS), ("page_size", I),
                       ("probe_status", I), ("probe_body", S), ("subject_max_offset", L))

COURSE_PAGES = _struct(("page_id", L), ("run_id", L), ("request_offset", L), ("status", I),
                       ("body", S), ("error", S), ("fetched_at", TS))

SUBJECT_PAGES = _struct(("page_id", L), ("run_id", L), ("category_slug", S), ("offset_val", L),
                        ("status", I), ("body", S), ("error", S), ("fetched_at", TS))

BROWSE_REQUESTS = _struct(("request_id", L), ("requested_at", TS), ("search", S), ("category", S),
                          ("level", S), ("language", S), ("source_name", S), ("page_param", S),
                          ("limit_param", S))

ITEM_REQUESTS = _struct(("request_id", L), ("requested_at", TS), ("route", S), ("course_id", S))

TYPED_SEARCHES = _struct(("search_id", L), ("typed_at", TS), ("term", S))

NEIGHBOUR = T.StructType([T.StructField("title", S), T.StructField("link", S),
                          T.StructField("score", D)])
NEIGHBOURS = T.StructType([T.StructField("_id", S),
                           T.StructField("similar_courses", T.ArrayType(NEIGHBOUR))])

TABLE_SCHEMAS = {
    "catalog": CATALOG,
    "subjects": SUBJECTS,
    "harvest_runs": HARVEST_RUNS,
    "course_pages": COURSE_PAGES,
    "subject_pages": SUBJECT_PAGES,
    "browse_requests": BROWSE_REQUESTS,
    "item_requests": ITEM_REQUESTS,
    "archive_runs": HARVEST_RUNS,
    "archive_course_pages": COURSE_PAGES,
    "archive_subject_pages": SUBJECT_PAGES,
    "typed_searches": TYPED_SEARCHES,
    "neighbours_previous": NEIGHBOURS,
    "neighbours_current": NEIGHBOURS,
}
