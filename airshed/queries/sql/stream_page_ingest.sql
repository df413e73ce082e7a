SELECT endpoint, page, page_pos, fetch_id,
    try_strptime(left(entry ->> '$.period.datetimeFrom.utc', 10), '%Y-%m-%d')::DATE AS date,
    round((entry ->> 'value')::DECIMAL(30, 12), 4)::DOUBLE AS value
FROM page_entries
WHERE kind = 'days' AND (entry ->> 'value')::DOUBLE >= 0
