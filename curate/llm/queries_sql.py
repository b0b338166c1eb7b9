"""Brute-force DuckDB reference implementations of the :mod:`curate.llm.queries` that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components. Requires ``nodes (id)`` and ``links (one, other)``, with every edge in both directions.
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS start FROM nodes
    UNION SELECT other, start FROM reached JOIN links ON id = one WHERE start < other
), components AS (SELECT id, min(start) AS component_id FROM reached GROUP BY id)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS total
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS content
    FROM words
), repeats AS (
    SELECT *, place + 19 <= total AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, list_distinct([
        array_to_string(words[start + 1:start + 5], ' ') FOR start IN range(greatest(len(words) - 4, sign(len(words))))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_EXPR}, ''), {_WORD_PATTERN}) AS words FROM documents)
), postings AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT a.id AS one, b.id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""
