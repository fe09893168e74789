WITH ranked AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
        rank() OVER same_payload > 1 AS is_revisit, first(page_id) OVER same_payload AS original
    FROM pages
    WINDOW same_payload AS (
        PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST, coalesce(url, '') DESC
    )
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits give four base32 digits.
    array_to_string([
        substr(
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32, 1
        )
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM ranked
