"""DuckDB SQL reference implementations of selected queries, over views named after the tables."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
)"""


def _build_shingles_sql(table: str, key: str, width: int) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size
    FROM (
        SELECT DISTINCT {key}, unnest([
            array_to_string(words[i:i + {width - 1}], ' ')
            FOR i IN range(1, greatest(len(words) - {width - 1}, least(len(words), 1)) + 1)
        ]) AS shingle
        FROM (SELECT {key}, {_WORDS} AS words FROM {table})
    )
    """


def _build_phrases_sql(table: str, key: str) -> str:
    return f"""
    SELECT {key}, ' ' || array_to_string(words, ' ') || ' ' AS phrase
    FROM (SELECT {key}, {_WORDS} AS words FROM {table})
    """


WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
),
grouped AS (
    SELECT doc_id, content,
        first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size
    FROM contents
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM grouped
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS ({_build_shingles_sql("documents", "doc_id", 4)}),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id, size
"""

CONTAMINATION_REPORT = f"""
WITH matches AS (
    SELECT doc_id, item_id, count(*) / item.size AS share
    FROM ({_build_shingles_sql("documents", "doc_id", 5)}) document
    JOIN ({_build_shingles_sql("benchmark", "item_id", 5)}) item USING (shingle)
    GROUP BY doc_id, item_id, item.size
    HAVING share >= 0.8
    UNION
    SELECT doc_id, item_id, 1
    FROM ({_build_phrases_sql("documents", "doc_id")}) document
    JOIN ({_build_phrases_sql("benchmark", "item_id")} WHERE len(words) BETWEEN 1 AND 4) item
        ON contains(document.phrase, item.phrase)
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (share IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""
