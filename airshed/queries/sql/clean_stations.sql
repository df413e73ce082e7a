SELECT location_id, station_name, city, country_code, country_name, latitude, longitude
FROM judged_stations
WHERE reason IS NULL
