"""Expected-result SQL (DuckDB dialect) of the harvest queries.

Each statement reads the stored tables as views named after them and returns
the same columns as the query of the same name; the tests compare both.
"""

COURSE_PAGE_OFFSETS_SQL = """
WITH probe AS (
  SELECT run_id, page_size,
         CASE WHEN probe_status = 200 AND json_valid(probe_body)
              THEN coalesce(TRY_CAST(json_extract(probe_body, '$.paging.total') AS BIGINT), 0)
         END AS total
  FROM harvest_runs)
SELECT run_id, o AS request_offset, page_size
FROM probe, generate_series(0, total - 1, page_size) AS g(o)
WHERE total > 0
"""

SUBJECT_REQUEST_GRID_SQL = """
SELECT r.run_id, s.slug AS category_slug, o AS offset_val
FROM harvest_runs r, subjects s,
     generate_series(0, coalesce(r.subject_max_offset, 1000) - 1, r.page_size) AS g(o)
WHERE s.enabled
"""

# One row per stored page of both feeds, repeats of a page_id collapsed.
_PAGES = """
  SELECT DISTINCT 'course' AS feed, page_id, run_id, CAST(NULL AS VARCHAR) AS category_slug,
         request_offset, status, body, fetched_at FROM course_pages
  UNION ALL
  SELECT DISTINCT 'subject', page_id, run_id, category_slug, offset_val, status, body, fetched_at
  FROM subject_pages
"""

_OUTCOMES = f"""
  SELECT *,
         CASE WHEN status IS NULL THEN 'no_response'
              WHEN status <> 200 THEN 'http_' || status
              WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
              WHEN json_type(body) <> 'OBJECT'
                   OR coalesce(json_type(body, CASE WHEN feed = 'course' THEN '$.elements'
                                                    ELSE '$.works' END), '') <> 'ARRAY'
                THEN 'no_items'
         END AS kind
  FROM ({_PAGES})
"""

_KEPT = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, feed, category_slug, request_offset
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM ({_OUTCOMES}) WHERE kind IS NULL)
  WHERE rn = 1
"""

DROP_FAILED_PAGES_SQL = f"""
SELECT page_id, feed, run_id, category_slug, request_offset,
       CAST(json_array_length(body, CASE WHEN feed = 'course' THEN '$.elements'
                                         ELSE '$.works' END) AS INTEGER) AS n_items,
       fetched_at
FROM ({_KEPT})
"""

FAILED_PAGE_REPORT_SQL = f"""
WITH o AS ({_OUTCOMES}),
ok AS (SELECT run_id, feed, category_slug, request_offset, max(fetched_at) AS last_ok
       FROM o WHERE kind IS NULL GROUP BY ALL)
SELECT f.run_id, f.feed, f.kind, count(*) AS pages,
       count(*) FILTER (WHERE ok.last_ok > f.fetched_at) AS retried_ok
FROM o f LEFT JOIN ok ON f.run_id = ok.run_id AND f.feed = ok.feed
     AND f.category_slug IS NOT DISTINCT FROM ok.category_slug
     AND f.request_offset = ok.request_offset
WHERE f.kind IS NOT NULL
GROUP BY ALL
"""

_REQUESTS = f"""
  SELECT run_id, 'course' AS feed, CAST(NULL AS VARCHAR) AS category_slug, request_offset
  FROM ({COURSE_PAGE_OFFSETS_SQL})
  UNION ALL
  SELECT run_id, 'subject', category_slug, offset_val FROM ({SUBJECT_REQUEST_GRID_SQL})
"""

MISSING_PAGE_REQUESTS_SQL = f"""
WITH o AS ({_OUTCOMES}),
stats AS (
  SELECT run_id, feed, category_slug, request_offset, count(*) AS attempts,
         arg_max(status, (fetched_at, page_id)) AS last_status,
         bool_or(kind IS NULL) AS has_ok
  FROM o GROUP BY ALL)
SELECT q.run_id, q.feed, q.category_slug, q.request_offset,
       coalesce(s.attempts, 0) AS attempts, s.last_status
FROM ({_REQUESTS}) q LEFT JOIN stats s
  ON q.run_id = s.run_id AND q.feed = s.feed
 AND q.category_slug IS NOT DISTINCT FROM s.category_slug AND q.request_offset = s.request_offset
WHERE NOT coalesce(s.has_ok, false)
"""

HARVEST_RUN_SUMMARY_SQL = f"""
WITH o AS ({_OUTCOMES}),
feeds AS (SELECT run_id, f AS feed, finished_at IS NOT NULL AS finished
          FROM harvest_runs, (VALUES ('course'), ('subject')) v(f)),
req AS (SELECT run_id, feed, count(*) AS requests FROM ({_REQUESTS}) GROUP BY ALL),
miss AS (SELECT run_id, feed, count(*) AS missing FROM ({MISSING_PAGE_REQUESTS_SQL}) GROUP BY ALL),
kept AS (SELECT run_id, feed, count(*) AS usable_pages, sum(n_items) AS records
         FROM ({DROP_FAILED_PAGES_SQL}) GROUP BY ALL),
failed AS (SELECT run_id, feed, count(*) AS failed_pages FROM o WHERE kind IS NOT NULL GROUP BY ALL)
SELECT feeds.run_id, feeds.feed, coalesce(requests, 0) AS requests,
       coalesce(usable_pages, 0) AS usable_pages, coalesce(failed_pages, 0) AS failed_pages,
       coalesce(missing, 0) AS missing, coalesce(records, 0) AS records, finished
FROM feeds
LEFT JOIN req USING (run_id, feed) LEFT JOIN miss USING (run_id, feed)
LEFT JOIN kept USING (run_id, feed) LEFT JOIN failed USING (run_id, feed)
"""

EMPTY_FEED_FALLBACK_SQL = f"""
WITH kept AS (SELECT run_id, feed, sum(n_items) AS records FROM ({DROP_FAILED_PAGES_SQL}) GROUP BY ALL)
, probes AS (SELECT run_id, coalesce(probe_status = 200 AND json_valid(probe_body)
    AND coalesce(TRY_CAST(json_extract(probe_body, '$.paging.total') AS BIGINT), 0) > 0, false) AS ok
  FROM harvest_runs)
SELECT r.run_id, v.f AS feed,
       CASE WHEN v.f = 'course' AND NOT r.ok THEN 0 ELSE coalesce(k.records, 0) END AS records,
       CASE WHEN v.f = 'course' THEN r.ok END AS probe_ok
FROM probes r CROSS JOIN (VALUES ('course'), ('subject')) v(f)
LEFT JOIN kept k ON k.run_id = r.run_id AND k.feed = v.f
"""

# Items of the kept pages as JSON values with their position.
_ITEMS = f"""
  SELECT k.feed, k.page_id, k.run_id, k.category_slug, k.request_offset, k.fetched_at,
         CAST(i.pos - 1 AS INTEGER) AS pos, i.item
  FROM ({_KEPT}) k,
       unnest(CAST(json_extract(k.body, CASE WHEN k.feed = 'course' THEN '$.elements'
                                              ELSE '$.works' END) AS JSON[]))
         WITH ORDINALITY AS i(item, pos)
"""

_COURSE_RECORDS = f"""
  SELECT it.page_id, it.pos,
    CASE WHEN json_extract(item, '$.name') IS NULL THEN '' ELSE json_extract_string(item, '$.name') END AS title,
    CASE WHEN json_extract(item, '$.description') IS NULL THEN ''
         ELSE json_extract_string(item, '$.description') END AS description,
    CASE WHEN json_type(item, '$.domainTypes[0].subdomainId') = 'VARCHAR'
         THEN json_extract_string(item, '$.domainTypes[0].subdomainId') ELSE 'General' END AS category,
    CASE WHEN json_type(item, '$.primaryLanguages[0]') = 'VARCHAR'
         THEN json_extract_string(item, '$.primaryLanguages[0]') ELSE 'en' END AS language,
    'Unknown' AS level, 'Coursera' AS source_name,
    'https://courses.example.net/learn/' ||
      CASE WHEN json_type(item, '$.slug') = 'VARCHAR' THEN json_extract_string(item, '$.slug') ELSE '' END
      AS link,
    r.started_at AS last_updated
  FROM ({_ITEMS}) it JOIN harvest_runs r USING (run_id)
  WHERE it.feed = 'course'
"""

NORMALIZE_COURSE_ITEMS_SQL = f"SELECT * FROM ({_COURSE_RECORDS})"

# Display label of a subject slug: '_' to spaces, each space-delimited word capitalized.
def _label(expr: str) -> str:
    return (f"array_to_string(list_transform(string_split(replace({expr}, '_', ' '), ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")

SUBJECT_LABELS_SQL = f"SELECT slug, {_label('slug')} AS label, enabled FROM subjects"

_SUBJECT_RECORDS = f"""
  SELECT it.page_id, it.pos,
    CASE WHEN json_extract(item, '$.title') IS NULL THEN 'Unknown Title'
         ELSE json_extract_string(item, '$.title') END AS title,
    CASE WHEN len(list_filter(TRY_CAST(json_extract(item, '$.subject') AS VARCHAR[]),
                              lambda x: x IS NOT NULL)) > 0
         THEN 'Topics: ' || array_to_string(list_filter(TRY_CAST(json_extract(item, '$.subject')
                              AS VARCHAR[]), lambda x: x IS NOT NULL)[1:5], ', ')
         ELSE 'No description available' END AS description,
    {_label('it.category_slug')} AS category,
    'en' AS language, 'N/A' AS level, 'OpenLibrary' AS source_name,
    'https://books.example.org' ||
      CASE WHEN json_type(item, '$.key') = 'VARCHAR' THEN json_extract_string(item, '$.key') ELSE '' END
      AS link,
    r.started_at AS last_updated
  FROM ({_ITEMS}) it JOIN harvest_runs r USING (run_id)
  WHERE it.feed = 'subject'
"""

NORMALIZE_SUBJECT_WORKS_SQL = f"SELECT * FROM ({_SUBJECT_RECORDS})"

UNION_FEEDS_SQL = f"""
SELECT 'course' AS feed, * FROM ({_COURSE_RECORDS})
UNION ALL
SELECT 'subject' AS feed, * FROM ({_SUBJECT_RECORDS})
"""

ITEMS_ON_SEVERAL_PAGES_SQL = f"""
SELECT run_id, json_extract_string(item, '$.slug') AS slug, count(DISTINCT page_id) AS pages,
       list_sort(list(DISTINCT request_offset)) AS offsets
FROM ({_ITEMS})
WHERE feed = 'course' AND json_type(item, '$.slug') = 'VARCHAR'
GROUP BY ALL HAVING count(DISTINCT page_id) >= 2
"""

WORKS_IN_SEVERAL_SUBJECTS_SQL = f"""
SELECT run_id, json_extract_string(item, '$.key') AS work_key,
       list_sort(list(DISTINCT category_slug)) AS slugs
FROM ({_ITEMS})
WHERE feed = 'subject' AND json_type(item, '$.key') = 'VARCHAR'
  AND json_extract_string(item, '$.key') <> ''
GROUP BY ALL HAVING count(DISTINCT category_slug) >= 2
"""

_PROFILE_FIELDS = {"course": ["name", "slug", "description", "primaryLanguages", "domainTypes"],
                   "subject": ["title", "key", "subject"]}

PAGE_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, '{f}' AS field, count(*) AS items,
       count(*) FILTER (WHERE json_extract(item, '$.{f}') IS NULL) AS missing,
       count(*) FILTER (WHERE json_type(item, '$.{f}') = 'NULL') AS null_value,
       count(*) FILTER (WHERE (json_type(item, '$.{f}') = 'VARCHAR'
                               AND json_extract_string(item, '$.{f}') = '')
                           OR (json_type(item, '$.{f}') = 'ARRAY'
                               AND json_array_length(item, '$.{f}') = 0)) AS empty
FROM ({_ITEMS}) WHERE feed = '{feed}'"""
    for feed, fields in _PROFILE_FIELDS.items() for f in fields)

EXPECTED_SQL: dict[str, str] = {
    "course_page_offsets": COURSE_PAGE_OFFSETS_SQL,
    "subject_request_grid": SUBJECT_REQUEST_GRID_SQL,
    "drop_failed_pages": DROP_FAILED_PAGES_SQL,
    "failed_page_report": FAILED_PAGE_REPORT_SQL,
    "missing_page_requests": MISSING_PAGE_REQUESTS_SQL,
    "harvest_run_summary": HARVEST_RUN_SUMMARY_SQL,
    "empty_feed_fallback": EMPTY_FEED_FALLBACK_SQL,
    "normalize_course_items": NORMALIZE_COURSE_ITEMS_SQL,
    "subject_labels": SUBJECT_LABELS_SQL,
    "normalize_subject_works": NORMALIZE_SUBJECT_WORKS_SQL,
    "union_feeds": UNION_FEEDS_SQL,
    "items_on_several_pages": ITEMS_ON_SEVERAL_PAGES_SQL,
    "works_in_several_subjects": WORKS_IN_SEVERAL_SUBJECTS_SQL,
    "page_field_profile": PAGE_FIELD_PROFILE_SQL,
}
