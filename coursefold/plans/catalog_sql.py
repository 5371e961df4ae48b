"""Expected-result SQL (DuckDB dialect) of the catalog maintenance queries.

Each statement reads the stored tables as views named after them and returns
the same columns as the query of the same name; the tests compare both.
"""

from coursefold.plans.harvest_sql import _COURSE_RECORDS, _ITEMS, _SUBJECT_RECORDS

CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH run AS (SELECT run_id, started_at FROM harvest_runs ORDER BY run_id DESC LIMIT 1),
recs AS (
  SELECT u.*, it.fetched_at FROM (
    SELECT 'course' AS feed, * FROM ({_COURSE_RECORDS})
    UNION ALL SELECT 'subject', * FROM ({_SUBJECT_RECORDS})) u
  JOIN ({_ITEMS}) it ON it.feed = u.feed AND it.page_id = u.page_id AND it.pos = u.pos
  WHERE it.run_id = (SELECT run_id FROM run)),
after AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_name, link
                   ORDER BY fetched_at DESC, pos DESC, page_id DESC) AS rn FROM recs)
  WHERE rn = 1),
before AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_name, link
                   ORDER BY last_updated DESC NULLS LAST, _id) AS rn
                 FROM catalog WHERE source_name IS NOT NULL AND link IS NOT NULL
                   AND last_updated < (SELECT started_at FROM run))
  WHERE rn = 1)
SELECT coalesce(b.source_name, a.source_name) AS source_name, coalesce(b.link, a.link) AS link,
       CASE WHEN b.link IS NULL THEN 'new' WHEN a.link IS NULL THEN 'vanished'
            WHEN b.title IS NOT DISTINCT FROM a.title AND b.description IS NOT DISTINCT FROM a.description
             AND b.category IS NOT DISTINCT FROM a.category AND b.language IS NOT DISTINCT FROM a.language
            THEN 'same' ELSE 'changed' END AS change
FROM before b FULL OUTER JOIN after a ON b.source_name = a.source_name AND b.link = a.link
"""

CATALOG_DUPLICATE_REPORT_SQL = """
SELECT source_name, link, count(*) AS copies, count(DISTINCT title) AS distinct_titles,
       min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM catalog WHERE source_name IS NOT NULL AND link IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

CATALOG_DEDUPE_LATEST_SQL = """
SELECT _id, title, description, category, language, level, source_name, link, last_updated, rate
FROM (SELECT *, row_number() OVER (PARTITION BY source_name, link
                                   ORDER BY last_updated DESC NULLS LAST, _id) AS rn
      FROM catalog WHERE source_name IS NOT NULL AND link IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT _id, title, description, category, language, level, source_name, link, last_updated, rate
FROM catalog WHERE source_name IS NULL OR link IS NULL
"""

VALIDATE_CATALOG_SQL = """
SELECT _id, CASE
  WHEN NOT coalesce(regexp_full_match(_id, '[0-9a-f]{24}'), false) THEN 'bad_id'
  WHEN source_name IS NULL OR source_name NOT IN ('Coursera', 'OpenLibrary') THEN 'no_source'
  WHEN link IS NULL OR link = '' THEN 'no_link'
  WHEN category IS NULL OR trim(category) = '' THEN 'no_category'
  WHEN category <> trim(category) THEN 'padded_category'
  WHEN title IS NULL THEN 'no_title'
  WHEN language IS NULL THEN 'no_language'
  WHEN level IS NULL THEN 'no_level'
END AS reason
FROM catalog
"""

CROSS_FEED_CATEGORY_OVERLAP_SQL = """
WITH k AS (
  SELECT trim(translate(lower(category), '-_', '  ')) AS category_key, category, source_name
  FROM catalog WHERE category IS NOT NULL AND source_name IN ('Coursera', 'OpenLibrary'))
SELECT category_key,
       count(*) FILTER (WHERE source_name = 'Coursera') AS course_rows,
       count(*) FILTER (WHERE source_name = 'OpenLibrary') AS book_rows,
       EXISTS (SELECT 1 FROM k a JOIN k b ON a.category = b.category
               WHERE a.category_key = k.category_key AND a.source_name = 'Coursera'
                 AND b.source_name = 'OpenLibrary') AS exact_match
FROM k GROUP BY category_key
HAVING course_rows > 0 AND book_rows > 0
"""

EXPECTED_SQL: dict[str, str] = {
}

CATALOG_HISTORY_SQL = """
WITH appends AS (
  SELECT * FROM catalog WHERE source_name IS NOT NULL AND link IS NOT NULL AND last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_name, link, last_updated ORDER BY _id) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
         OR description IS DISTINCT FROM lag(description) OVER w
         OR language IS DISTINCT FROM lag(language) OVER w OR level IS DISTINCT FROM lag(level) OVER w AS starts
  FROM appends WINDOW w AS (PARTITION BY source_name, link ORDER BY last_updated)),
numbered AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY source_name, link ORDER BY last_updated)::int AS version
  FROM marked)
SELECT source_name, link, version, title, description, language, level, min(last_updated) AS valid_from,
       lead(min(last_updated)) OVER (PARTITION BY source_name, link ORDER BY version) AS valid_to,
       count(*) AS appends
FROM numbered GROUP BY source_name, link, version, title, description, language, level
"""
