"""Independent DuckDB SQL reference implementations of two corpus queries, comparing all overlapping pairs."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = r"""
WITH
item_words AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words,
        least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
),
item_shingles AS (
    SELECT DISTINCT item_id, words,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM item_words
),
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id, words) AS size FROM item_shingles),
document_words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words,
        unnest((SELECT list(DISTINCT width) FROM item_words)) AS width
    FROM documents
),
document_shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM document_words
),
leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment FROM document_shingles JOIN sized USING (shingle)
    GROUP BY doc_id, item_id, words, size HAVING 100 * count(*) >= 75 * size
)
SELECT
    doc_id,
    count(containment) > 0 AS contaminated,
    count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment,
    first(leaks.item_id ORDER BY leaks.containment DESC, leaks.item_id NULLS FIRST) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""
