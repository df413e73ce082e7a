SELECT kind, fetch_id, countries_id, monitor, endpoint, page,
    unnest(range(result_count))::INT AS page_pos, unnest(json_extract(document, '$.results[*]')) AS entry
FROM judged_pages
WHERE state = 'current'
