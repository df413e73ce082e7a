WITH held AS (
    SELECT endpoint, count(*) AS pages, sum(result_count) AS received, max(page) AS last_page,
        arg_min(coalesce(try_cast(regexp_replace(coalesce(found, '0'), '[<>+]', '', 'g') AS BIGINT), 9999999), page)
            AS expected
    FROM judged_pages WHERE kind = 'days' AND state = 'current' GROUP BY ALL
)
SELECT endpoint, endpoint IN (SELECT endpoint FROM sensor_request_manifest) AS wanted,
    coalesce(held.pages, 0) AS pages, coalesce(held.received, 0)::BIGINT AS received, expected, CASE
        WHEN endpoint NOT IN (SELECT endpoint FROM day_pages) THEN 'not_fetched'
        WHEN held.pages IS NULL THEN 'unreadable'
        WHEN last_page > held.pages THEN 'page_gap'
        WHEN expected = 9999999 THEN 'unknown_total'
        WHEN held.received < expected THEN 'short'
        ELSE 'complete'
    END AS status
FROM (SELECT endpoint FROM day_pages UNION SELECT endpoint FROM sensor_request_manifest) LEFT JOIN held USING (endpoint)
