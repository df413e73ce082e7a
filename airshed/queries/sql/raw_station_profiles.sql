WITH used AS (
    SELECT * FROM typed_readings SEMI JOIN pollutant_limits USING (parameter)
    WHERE value >= 0
        AND COLUMNS('location_id|station_name|city|country_code|country_name|latitude|longitude') IS NOT NULL
)
SELECT location_id, station_name, city, country_code, country_name, latitude, longitude,
    avg(value) FILTER (parameter = 'no2') AS no2,
    avg(value) FILTER (parameter = 'o3') AS o3,
    avg(value) FILTER (parameter = 'pm10') AS pm10,
    avg(value) FILTER (parameter = 'pm25') AS pm25
FROM used
GROUP BY location_id, station_name, city, country_code, country_name, latitude, longitude
HAVING count(DISTINCT parameter) > (SELECT count(DISTINCT parameter) // 2 FROM used)
