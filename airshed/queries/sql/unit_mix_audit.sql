WITH units AS (SELECT * REPLACE (coalesce(unit, '') AS unit) FROM clean_measurements),
mixing AS (SELECT location_id, parameter, count(DISTINCT unit) > 1 AS is_mixed FROM units GROUP BY ALL)
SELECT parameter, unit, count(*) AS readings, count(DISTINCT location_id) AS stations,
    count(DISTINCT location_id) FILTER (is_mixed) AS mixed_stations,
    avg(value) AS mean_value, max(value) AS max_value, 100 * avg(above_who) AS pct_above_who
FROM units JOIN mixing USING (location_id, parameter)
GROUP BY ALL
