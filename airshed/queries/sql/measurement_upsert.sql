SELECT date, location_id, country_code, country_name, parameter, value, unit, 'archive' AS origin
FROM plausible_readings ANTI JOIN stream_reading_upsert USING (location_id, parameter, date)
UNION ALL
SELECT date, location_id, country_code, country_name, parameter, value, unit, coalesce(origin, 'new')
FROM stream_reading_upsert
JOIN clean_stations USING (location_id)
LEFT JOIN (
    SELECT DISTINCT location_id, parameter, date, 'replacement' AS origin FROM plausible_readings
) USING (location_id, parameter, date)
