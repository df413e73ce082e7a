SELECT location_id, station_name, city, country_code, country_name, latitude, longitude
FROM (
    SELECT * FROM ingest_stations WHERE location_id IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY country_code, page, page_pos) = 1
)
WHERE latitude BETWEEN 34 AND 72 AND longitude BETWEEN -25 AND 45
