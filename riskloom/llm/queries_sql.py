"""DuckDB reference SQL for the corpus queries that have exact results, written for readability over speed."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
        doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT}) AS text_sha256
    FROM documents WINDOW same_text AS (PARTITION BY {_LOWERCASE_TEXT})
"""

JACCARD_COMPONENTS = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    starts AS (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM split WHERE len(words) > 0),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', words[start], words[start + 1], words[start + 2]) AS shingle FROM starts
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT one.doc_id AS source, other.doc_id AS target FROM sized AS one JOIN sized AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.n, other.n HAVING 100 * count(*) >= 90 * (one.n + other.n - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, target FROM reached JOIN links ON other = source
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
