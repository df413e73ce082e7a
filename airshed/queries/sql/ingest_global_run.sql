SELECT date, location_id, nullif(station_name, '') AS station_name, nullif(city, '') AS city,
    country_code, country_name, latitude, longitude, nullif(parameter, '') AS parameter, value, nullif(unit, '') AS unit
FROM listed_sensors JOIN stream_page_ingest USING (endpoint)
WHERE in_global AND parameter_id IN (1, 2, 7, 10) AND year(date) IN (2022, 2023)
