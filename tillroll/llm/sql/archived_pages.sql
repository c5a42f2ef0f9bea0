WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ('0b' || substr(unhex(sha1(payload))::BIT::VARCHAR, 1 + 5 * digit, 5))::INTEGER]), '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
