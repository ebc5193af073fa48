"""DuckDB SQL reference queries for validating deduplication results on small tables."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compared
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY compared ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY compared) AS group_size,
    doc_id = keep_id AS kept,
    sha256(compared) AS text_sha256
FROM texts
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared.n >= 75 * (one.n + other.n - shared.n)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""
