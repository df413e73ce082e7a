SELECT * FROM (
    SELECT raw_date AS date, location_id, raw_parameter AS parameter, value, unit, CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN value NOT BETWEEN low_fence AND high_fence THEN 'outlier'
        WHEN location_id NOT IN (SELECT location_id FROM clean_stations) THEN 'invalid_station'
    END AS reason
    FROM judged_readings LEFT JOIN outlier_fences USING (location_id, parameter)
)
WHERE reason IS NOT NULL
