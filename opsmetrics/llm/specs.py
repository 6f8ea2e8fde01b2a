"""Plain DuckDB SQL for the corpus queries whose results it can state. The tests compare the two."""

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), records AS (
    SELECT *, CASE WHEN strlen(payload) >= 100 AND page_id <> first_id THEN first_id END AS refers_to FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM records
"""
