"""Expected-result SQL (DuckDB dialect) of the browse queries.

Each statement reads the stored tables as views named after them and returns
the same columns as the query of the same name; the tests compare both.
"""

# Raw string-to-integer reading of the browse service's page parameters.
_PARSED_PARAMS = r"""
  SELECT request_id,
         TRY_CAST(NULLIF(regexp_extract(page_param, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS p,
         TRY_CAST(NULLIF(regexp_extract(limit_param, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS s
  FROM browse_requests
"""

PARSE_BROWSE_PARAMS_SQL = f"""
WITH raw AS ({_PARSED_PARAMS}),
parsed AS (
  SELECT request_id,
         CASE WHEN p IS NULL OR p = 0 THEN 1 ELSE p END AS page,
         CASE WHEN s IS NULL OR s = 0 THEN 20 ELSE s END AS page_size
  FROM raw)
SELECT request_id, page, page_size,
       CAST(CASE WHEN page < 0 OR page_size < 0 THEN 400 ELSE 200 END AS INTEGER) AS status
FROM parsed
"""

TITLE_SEARCH_SQL = """
SELECT _id, title FROM catalog WHERE regexp_matches(title, 'tion', 'i')
"""

FACET_FILTER_SQL = """
SELECT _id, category, level, language FROM catalog
WHERE category = 'General' AND level = 'Unknown' AND language = 'en'
"""

SOURCE_FILTER_SQL = """
SELECT _id, source_name FROM catalog WHERE source_name = 'OpenLibrary'
"""

PAGINATE_SQL = """
SELECT _id, position FROM (
  SELECT _id, row_number() OVER (ORDER BY _id) AS position FROM catalog)
WHERE position BETWEEN 1 AND 20
"""

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM catalog"

DISTINCT_FACETS_SQL = """
SELECT DISTINCT 'language' AS facet, language AS value FROM catalog
UNION SELECT DISTINCT 'level', level FROM catalog
UNION SELECT DISTINCT 'source_name', source_name FROM catalog
"""

FACET_VALUE_COUNTS_SQL = """
SELECT 'category' AS facet, category AS value, count(*) AS rows FROM catalog GROUP BY 2
UNION ALL SELECT 'language', language, count(*) FROM catalog GROUP BY 2
UNION ALL SELECT 'level', level, count(*) FROM catalog GROUP BY 2
UNION ALL SELECT 'source_name', source_name, count(*) FROM catalog GROUP BY 2
"""

DETAIL_VIEW_SQL = """
SELECT _id, title, description, language, source_name, level, link FROM catalog
"""

DESCRIPTION_SNIPPET_SQL = """
SELECT _id, CASE WHEN description IS NOT NULL AND length(description) > 0
                 THEN substring(description, 1, 100) || '...' ELSE 'No description' END AS snippet
FROM catalog
"""

SEARCH_TERM_COUNTS_SQL = """
SELECT search, count(*) AS requests FROM browse_requests
WHERE search IS NOT NULL AND search <> '' GROUP BY search
"""

EXPECTED_SQL: dict[str, str] = {
    "parse_browse_params": PARSE_BROWSE_PARAMS_SQL,
    "title_search": TITLE_SEARCH_SQL,
    "facet_filter": FACET_FILTER_SQL,
    "source_filter": SOURCE_FILTER_SQL,
    "paginate": PAGINATE_SQL,
    "distinct_categories": DISTINCT_CATEGORIES_SQL,
    "distinct_facets": DISTINCT_FACETS_SQL,
    "facet_value_counts": FACET_VALUE_COUNTS_SQL,
    "detail_view": DETAIL_VIEW_SQL,
    "description_snippet": DESCRIPTION_SNIPPET_SQL,
    "search_term_counts": SEARCH_TERM_COUNTS_SQL,
}

CARD_VIEW_SQL = """
SELECT _id, upper(category) AS category_label, title,
       CASE WHEN description IS NOT NULL AND length(description) > 0
            THEN substring(description, 1, 100) || '...' ELSE 'No description' END AS snippet,
       source_name, language
FROM catalog
"""

EXPECTED_SQL["card_view"] = CARD_VIEW_SQL
