SELECT r.location_id,
    CASE WHEN c.location_id IS NOT NULL THEN 'valid'
        WHEN r.location_id IN (SELECT location_id FROM stations) THEN 'rejected'
        ELSE 'unknown' END AS registration,
    count(*) AS readings,
    count(DISTINCT (r.station_name, r.city, r.country_code, r.country_name, r.latitude, r.longitude)) AS variants,
    CASE WHEN c.location_id IS NOT NULL THEN count(*) FILTER (
        (r.station_name, r.city, r.country_code, r.country_name, r.latitude, r.longitude)
        IS DISTINCT FROM (c.station_name, c.city, c.country_code, c.country_name, c.latitude, c.longitude)
    ) END AS differing_readings
FROM typed_readings AS r LEFT JOIN clean_stations AS c ON r.location_id = c.location_id
WHERE r.location_id IS NOT NULL
GROUP BY r.location_id, c.location_id
