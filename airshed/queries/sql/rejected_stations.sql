SELECT ingest_seq, location_id, station_name, city, country_code, country_name, latitude, longitude, reason
FROM judged_stations
WHERE reason IS NOT NULL
