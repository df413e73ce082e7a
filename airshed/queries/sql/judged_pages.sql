WITH attempts AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT 'locations' AS kind, * FROM location_pages UNION ALL BY NAME SELECT 'days' AS kind, * FROM day_pages)
),
checked AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'corrupt'
    END AS fault
    FROM attempts
)
SELECT * EXCLUDE (body, fault),
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN fetch_id = max(fetch_id) FILTER (fault IS NULL) OVER (PARTITION BY countries_id, monitor, endpoint, page)
            THEN 'current'
        ELSE 'superseded' END AS state,
    CASE WHEN fault IS NULL THEN json_array_length(document, '$.results')::INT END AS result_count,
    json_extract_string(document, '$.meta.found') AS found
FROM checked
