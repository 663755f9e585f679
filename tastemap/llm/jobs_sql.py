"""DuckDB reference queries for the jobs in ``jobs`` that can be expressed in SQL."""

FIND_EXACT_COPIES = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
           sha256(normalized) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
    WINDOW equal AS (PARTITION BY normalized)"""

ARCHIVE_ROUND_TRIP = """
    SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, first_id, NULL) AS refers_to, url,
           'GET /' || regexp_replace(split_part(coalesce(url, ''), '#', 1), '^([a-z]+://)?[^/?]*/?', '') || ' HTTP/1.1'
               AS request_line,
           'HTTP/1.1 200 OK' AS status_line
    FROM (SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
                 sha256(coalesce(html, '')) AS payload_digest, min(page_id) OVER (PARTITION BY html) AS first_id,
                 payload_bytes >= 100 AND first_id < page_id AS is_revisit
          FROM pages)"""
