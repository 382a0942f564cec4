-- What an archive holds for each page: of pages with the same payload, the last is stored and the others refer to it.
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS digest_bits,
        nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ('0b' || substr(digest_bits, place, 5))::INTEGER, 1)
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to,
    replace(replace(trim(coalesce(url, 'about:blank'), ' ' || chr(9)), chr(13), '%0D'), chr(10), '%0A') AS url
FROM payloads
