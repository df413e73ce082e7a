SELECT s.*, count(value) AS readings, count(DISTINCT parameter)::INT AS pollutants,
    min(date) AS first_date, max(date) AS last_date,
    avg(value) FILTER (parameter = 'no2') AS no2,
    avg(value) FILTER (parameter = 'o3') AS o3,
    avg(value) FILTER (parameter = 'pm10') AS pm10,
    avg(value) FILTER (parameter = 'pm25') AS pm25,
    100 * avg(above_who) AS pct_above_who
FROM clean_stations AS s LEFT JOIN clean_measurements USING (location_id)
GROUP BY ALL
