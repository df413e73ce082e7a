SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude, parameter, value, unit
FROM listed_sensors JOIN stream_page_ingest USING (endpoint)
WHERE in_europe AND parameter_id IN (1, 2, 3, 5)
