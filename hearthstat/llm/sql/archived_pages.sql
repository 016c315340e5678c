WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, n, 5))::INTEGER + 1] FOR n IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(row_number() OVER same = 1, 'response', 'revisit') AS record_type,
    if(row_number() OVER same = 1, NULL, first_value(page_id) OVER same) AS refers_to
FROM payloads
WINDOW same AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
