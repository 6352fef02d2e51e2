-- Each page's payload, and the first page with the same one if it is large enough to revisit.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), placed AS (
    SELECT *, min(page_id) OVER alike AS first_page,
           payload_bytes >= 100 AND row_number() OVER alike > 1 AS is_revisit
    FROM payloads WINDOW alike AS (PARTITION BY payload_digest ORDER BY page_id)
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_page, NULL) AS refers_to
FROM placed
