"""DuckDB reference SQL for independently validating the corpus queries that plain SQL can express."""

ARCHIVE_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads),
records AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 AND page_id < original THEN original END AS refers_to FROM originals
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM records
"""
