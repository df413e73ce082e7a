WITH unbroken AS (
    SELECT * FROM judged_pages WHERE kind = 'days' AND state = 'current' AND page >= 1
    QUALIFY page = row_number() OVER (PARTITION BY endpoint ORDER BY page)
),
progress AS (
    SELECT sensor_id, endpoint, count(page)::INT + 1 AS next_page,
        coalesce(sum(result_count), 0)::BIGINT AS readings_held
    FROM sensor_request_manifest LEFT JOIN unbroken USING (endpoint)
    GROUP BY sensor_id, endpoint HAVING count(*) FILTER (result_count < unbroken.page_limit) = 0
)
SELECT sensor_id, endpoint, next_page,
    (SELECT count(*) FROM day_pages AS d WHERE d.endpoint = progress.endpoint AND d.page = next_page)
        AS failed_attempts,
    readings_held
FROM progress
