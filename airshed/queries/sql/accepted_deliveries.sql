SELECT DISTINCT delivery_id, sensor_id, location_id, parameter, date, value, unit,
    (value > guideline)::INT AS above_who, received_at
FROM (
    SELECT * REPLACE (lower(regexp_replace(parameter, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS parameter),
        make_timestamp(epoch_us(period_start))::DATE AS date
    FROM reading_feed
)
JOIN pollutant_limits USING (parameter) SEMI JOIN clean_stations USING (location_id)
WHERE year(date) BETWEEN 2022 AND 2025 AND value BETWEEN 0 AND ceiling
