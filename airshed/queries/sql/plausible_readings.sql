SELECT * EXCLUDE (raw_date, raw_parameter, reason)
FROM judged_readings SEMI JOIN clean_stations USING (location_id)
WHERE reason IS NULL
