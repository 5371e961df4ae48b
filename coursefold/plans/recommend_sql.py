"""Expected-result SQL (DuckDB dialect) of the recommender queries.

Each statement reads the stored tables as views named after them and returns
the same columns as the query of the same name; the tests compare both.
"""

CATEGORY_PAIR_LOAD_SQL = """
SELECT category, count(*) AS items, count(*) * (count(*) - 1) AS pairs
FROM catalog
WHERE category IS NOT NULL
  AND NOT regexp_full_match(coalesce(concat_ws(' ', title, description), ''),
                            '[ \\t\\n\\x0B\\f\\r]*')
GROUP BY category
"""

EXPECTED_SQL: dict[str, str] = {
    "category_pair_load": CATEGORY_PAIR_LOAD_SQL,
}

# Title and description joined by one space (nulls skipped), lower-cased; blank texts left out.
_TEXT = """
  SELECT _id, title, link, category, lower(concat_ws(' ', title, description)) AS text
  FROM catalog
  WHERE NOT regexp_full_match(concat_ws(' ', title, description), '[ \\t\\n\\x0B\\f\\r]*')
"""

COMPOSE_ITEM_TEXT_SQL = f"SELECT * FROM ({_TEXT})"

TOKENIZE_ITEMS_SQL = f"""
SELECT _id, regexp_split_to_array(regexp_replace(text, '[ \\t\\n\\x0B\\f\\r]+$', ''),
                                  '[ \\t\\n\\x0B\\f\\r]') AS tokens
FROM ({_TEXT})
"""

EXPECTED_SQL["compose_item_text"] = COMPOSE_ITEM_TEXT_SQL
EXPECTED_SQL["tokenize_items"] = TOKENIZE_ITEMS_SQL


# The ML feature library's default English stop words (181), in its own order.
_STOP_WORDS = """[
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself',
    'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which',
    'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be',
    'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an',
    'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for',
    'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after',
    'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under',
    'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all',
    'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not',
    'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don',
    'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d',
    'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s',
    'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t',
    'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t',
    'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t',
    'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s',
    'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'
]"""

REMOVE_STOP_WORDS_SQL = f"""
SELECT _id, list_filter(tokens, lambda t: NOT list_contains({_STOP_WORDS}, lower(t))) AS tokens,
       CAST(len(list_filter(tokens, lambda t: NOT list_contains({_STOP_WORDS}, lower(t))))
            AS INTEGER) AS n_tokens
FROM ({TOKENIZE_ITEMS_SQL})
"""

EXPECTED_SQL["remove_stop_words"] = REMOVE_STOP_WORDS_SQL

# MurmurHash3 x86-32 of each token's UTF-8 bytes with seed 42, in unsigned 64-bit
# arithmetic reduced modulo 2^32 after every step; the low 10 bits are the bucket.
_M32 = 4294967296
_C1, _C2 = 3432918353, 461845907           # block constants 0xcc9e2d51, 0x1b873593
_F1, _F2 = 2246822507, 3266489909          # finalizer constants 0x85ebca6b, 0xc2b2ae35


def _mul(a: str, c: int) -> str:
    return f"((({a}) * {c}) % {_M32})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) % {_M32})"


def _mix(k: str) -> str:
    return _mul(_rotl(_mul(k, _C1), 15), _C2)


def _little_endian(hexcol: str, start: str, nbytes: int) -> str:
    parts = " || ".join(f"substring({hexcol}, {start} + {2 * (nbytes - 1 - j)}, 2)"
                        for j in range(nbytes))
    return f"CAST('0x' || {parts} AS UBIGINT)"


_FOLD = (f"list_reduce(list_transform(range(0, n // 4), "
         f"lambda i: {_little_endian('hx', '8 * i + 1', 4)}), "
         f"lambda h, k: (({_rotl('xor(h, ' + _mix('k') + ')', 13)}) * 5 + 3864292196) % {_M32}, "
         f"CAST(42 AS UBIGINT))")
_TAIL = (f"CASE n % 4 WHEN 1 THEN {_little_endian('hx', '8 * (n // 4) + 1', 1)} "
         f"WHEN 2 THEN {_little_endian('hx', '8 * (n // 4) + 1', 2)} "
         f"WHEN 3 THEN {_little_endian('hx', '8 * (n // 4) + 1', 3)} END")

_KEPT_TOKENS = f"SELECT _id, unnest(tokens) AS t FROM ({REMOVE_STOP_WORDS_SQL})"

_TOKEN_BUCKETS = f"""
  WITH d AS (SELECT DISTINCT t FROM ({_KEPT_TOKENS})),
  s0 AS (SELECT t, hex(encode(t)) AS hx, octet_length(encode(t)) AS n FROM d),
  s1 AS (SELECT t, n, hx, {_FOLD} AS h FROM s0),
  s2 AS (SELECT t, n, CASE WHEN n % 4 = 0 THEN h ELSE xor(h, {_mix(_TAIL)}) END AS h FROM s1),
  s3 AS (SELECT t, xor(h, CAST(n AS UBIGINT)) AS h FROM s2),
  s4 AS (SELECT t, xor(h, h >> 16) AS h FROM s3),
  s5 AS (SELECT t, {_mul('h', _F1)} AS h FROM s4),
  s6 AS (SELECT t, xor(h, h >> 13) AS h FROM s5),
  s7 AS (SELECT t, {_mul('h', _F2)} AS h FROM s6)
  SELECT t, CAST(xor(h, h >> 16) % 1024 AS INTEGER) AS bucket FROM s7
"""

HASHED_TERM_COUNTS_SQL = f"""
SELECT k._id, b.bucket, CAST(count(*) AS DOUBLE) AS tf
FROM ({_KEPT_TOKENS}) k JOIN ({_TOKEN_BUCKETS}) b USING (t)
GROUP BY ALL
"""

IDF_WEIGHTS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({_TEXT})),
df AS (SELECT bucket, count(*) AS df FROM ({HASHED_TERM_COUNTS_SQL}) GROUP BY bucket)
SELECT CAST(r.range AS INTEGER) AS bucket, coalesce(df.df, 0) AS df,
       ln((n.n + 1.0) / (coalesce(df.df, 0) + 1.0)) AS idf
FROM range(0, 1024) r CROSS JOIN n LEFT JOIN df ON df.bucket = r.range
"""

TFIDF_VECTORS_SQL = f"""
WITH raw AS (
  SELECT c._id, c.bucket, c.tf * w.idf AS v
  FROM ({HASHED_TERM_COUNTS_SQL}) c JOIN ({IDF_WEIGHTS_SQL}) w USING (bucket)),
norm AS (SELECT _id, sqrt(sum(v * v)) AS norm FROM raw GROUP BY _id)
SELECT _id, bucket, v * (1.0 / norm) AS weight
FROM raw JOIN norm USING (_id)
WHERE norm > 0 AND v <> 0
"""

EXPECTED_SQL["hashed_term_counts"] = HASHED_TERM_COUNTS_SQL
EXPECTED_SQL["idf_weights"] = IDF_WEIGHTS_SQL
EXPECTED_SQL["tfidf_vectors"] = TFIDF_VECTORS_SQL

SIMILARITY_PAIRS_EXACT_SQL = f"""
WITH v AS (
  SELECT t._id, c.category, t.bucket, t.weight
  FROM ({TFIDF_VECTORS_SQL}) t JOIN ({_TEXT}) c USING (_id)
  WHERE c.category IS NOT NULL)
SELECT a._id, b._id AS similar_id, round(sum(a.weight * b.weight), 9) AS score
FROM v a JOIN v b ON a.category = b.category AND a.bucket = b.bucket AND a._id <> b._id
GROUP BY a._id, b._id
HAVING round(sum(a.weight * b.weight), 9) > 0.395
"""

RECOMMEND_SIMILAR_SQL = f"""
SELECT p._id, p.similar_id, c.title AS similar_title, c.link AS similar_link, p.score,
       CAST(p.rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY _id ORDER BY score DESC) AS rank
      FROM ({SIMILARITY_PAIRS_EXACT_SQL})) p
JOIN catalog c ON c._id = p.similar_id
WHERE p.rank <= 5
"""

RECOMMEND_EXACTLY_K_SQL = f"""
SELECT p._id, p.similar_id, c.title AS similar_title, p.score,
       CAST(p.position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY score DESC, similar_id) AS position
      FROM ({SIMILARITY_PAIRS_EXACT_SQL})) p
JOIN catalog c ON c._id = p.similar_id
WHERE p.position <= 5
"""

NEIGHBOUR_IN_DEGREE_SQL = f"""
SELECT r.similar_id AS _id, c.category, count(DISTINCT r._id) AS in_degree
FROM ({RECOMMEND_SIMILAR_SQL}) r LEFT JOIN catalog c ON c._id = r.similar_id
GROUP BY ALL
"""

NEIGHBOUR_MATCH_PERCENT_SQL = f"""
SELECT _id, CAST(row_number() OVER (PARTITION BY _id ORDER BY score DESC, similar_id) - 1 AS INTEGER)
         AS pos,
       similar_title AS title, similar_link AS link, CAST(round(score * 100) AS INTEGER) AS percent
FROM ({RECOMMEND_SIMILAR_SQL})
"""

EXPECTED_SQL["similarity_pairs_exact"] = SIMILARITY_PAIRS_EXACT_SQL
EXPECTED_SQL["recommend_similar"] = RECOMMEND_SIMILAR_SQL
EXPECTED_SQL["recommend_exactly_k"] = RECOMMEND_EXACTLY_K_SQL
EXPECTED_SQL["neighbour_in_degree"] = NEIGHBOUR_IN_DEGREE_SQL
EXPECTED_SQL["neighbour_match_percent"] = NEIGHBOUR_MATCH_PERCENT_SQL

NEAR_DUPLICATE_PAIRS_SQL = f"""
SELECT p._id, p.similar_id AS other_id, p.score,
       coalesce(a.link IS NOT NULL AND a.link = b.link AND a.source_name = b.source_name, false)
         AS same_link
FROM ({SIMILARITY_PAIRS_EXACT_SQL}) p
JOIN catalog a ON a._id = p._id JOIN catalog b ON b._id = p.similar_id
WHERE p.score >= 0.999999 AND p._id < p.similar_id
"""

EMPTY_VECTOR_ITEMS_SQL = f"""
SELECT s._id, c.category,
       CASE WHEN s.n_tokens = 0 THEN 'no_tokens' ELSE 'zero_weight' END AS reason
FROM ({REMOVE_STOP_WORDS_SQL}) s JOIN ({_TEXT}) c USING (_id)
WHERE s._id NOT IN (SELECT _id FROM ({TFIDF_VECTORS_SQL}))
"""

EXPECTED_SQL["near_duplicate_pairs"] = NEAR_DUPLICATE_PAIRS_SQL
EXPECTED_SQL["empty_vector_items"] = EMPTY_VECTOR_ITEMS_SQL

COLLECT_NEIGHBOUR_LISTS_SQL = f"""
SELECT _id, list(struct_pack(title := similar_title, link := similar_link, score := score)
                 ORDER BY score DESC, similar_id) AS similar_courses
FROM ({RECOMMEND_SIMILAR_SQL})
GROUP BY _id
"""

EXPECTED_SQL["collect_neighbour_lists"] = COLLECT_NEIGHBOUR_LISTS_SQL
EXPECTED_SQL["neighbours_overwrite"] = COLLECT_NEIGHBOUR_LISTS_SQL

NEIGHBOUR_DIFF_SQL = """
WITH listed AS (
  SELECT _id, n.title AS title, n.link AS link, 1 AS b, 0 AS a
  FROM (SELECT _id, unnest(similar_courses) AS n FROM neighbours_previous) WHERE n IS NOT NULL
  UNION ALL
  SELECT _id, n.title, n.link, 0, 1
  FROM (SELECT _id, unnest(similar_courses) AS n FROM neighbours_current) WHERE n IS NOT NULL),
each AS (SELECT _id, title, link, sum(b) AS b, sum(a) AS a FROM listed GROUP BY ALL)
SELECT _id, sum(b)::bigint AS n_before, sum(a)::bigint AS n_after,
       sum(greatest(a - b, 0))::bigint AS entered, sum(greatest(b - a, 0))::bigint AS dropped
FROM each GROUP BY _id HAVING sum(abs(a - b)) > 0
"""

EXPECTED_SQL["neighbour_diff"] = NEIGHBOUR_DIFF_SQL
