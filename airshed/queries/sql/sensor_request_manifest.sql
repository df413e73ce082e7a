SELECT sensor_id, endpoint, '2022-01-01T00:00:00Z' AS date_from, '2025-12-31T23:59:59Z' AS date_to, 1000 AS page_limit,
    min(location_id) AS location_id, min(parameter_id) AS parameter_id, count(*) AS listings
FROM listed_sensors
WHERE in_europe AND sensor_id IS NOT NULL AND parameter_id IN (1, 2, 3, 5)
GROUP BY sensor_id, endpoint
