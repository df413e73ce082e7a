SELECT parsed_readings.*, coalesce(value > guideline, false)::INT AS above_who, CASE
    WHEN date IS NULL THEN 'bad_date'
    WHEN value IS NULL THEN 'missing_value'
    WHEN ceiling IS NULL THEN 'unknown_parameter'
    WHEN year(date) NOT BETWEEN 2022 AND 2025 THEN 'out_of_window'
    WHEN value < 0 THEN 'negative'
    WHEN value > ceiling THEN 'above_ceiling'
    WHEN location_id IS NULL THEN 'no_station_id'
END AS reason
FROM parsed_readings LEFT JOIN pollutant_limits USING (parameter)
