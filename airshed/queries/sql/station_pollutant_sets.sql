SELECT country_code, array_to_string(l.parameter_ids, ',') AS parameter_ids,
    len(list_intersect(l.parameter_ids, [1, 2, 3, 5]))::INT AS wanted_pollutants,
    count(*) AS entries, count(DISTINCT location_id) AS stations
FROM listed_locations AS l SEMI JOIN ingest_stations USING (country_code, page, page_pos)
WHERE monitor
GROUP BY ALL
