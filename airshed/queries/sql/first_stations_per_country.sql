SELECT row_number() OVER (PARTITION BY country_code ORDER BY page, page_pos)::INT AS place,
    location_id, station_name, city, country_code, country_name, latitude, longitude
FROM ingest_stations
QUALIFY place <= 50
