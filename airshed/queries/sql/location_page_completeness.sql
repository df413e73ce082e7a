SELECT countries_id, monitor, count(*) AS attempts, count(*) FILTER (state = 'current') AS pages,
    max(page) - pages AS missing_pages,
    coalesce(sum(result_count) FILTER (state = 'current'), 0)::BIGINT AS received,
    (
        SELECT count(DISTINCT entry ->> 'id') FROM page_entries AS e
        WHERE e.countries_id = p.countries_id AND e.monitor = p.monitor
    ) AS locations,
    arg_max(coalesce(try_cast(regexp_replace(coalesce(found, '0'), '[<>]', '', 'g') AS BIGINT), 9999), page)
        FILTER (state = 'current') AS expected
FROM judged_pages AS p
WHERE kind = 'locations'
GROUP BY countries_id, monitor
