WITH days AS (
    SELECT location_id, parameter, date, s.latitude, s.longitude, count(*) FILTER (value > high_fence) AS removed,
        max(value) AS peak_value, 2 * count(*) FILTER (value > q3) > count(*) AS is_high
    FROM plausible_readings JOIN outlier_fences USING (location_id, parameter) JOIN clean_stations s USING (location_id)
    GROUP BY ALL
)
SELECT a.location_id, a.parameter, a.date, a.removed, a.peak_value,
    count(b.location_id) AS neighbours, count(*) FILTER (b.is_high) AS neighbours_high,
    CASE WHEN neighbours = 0 THEN 'unchecked' WHEN 2 * neighbours_high > neighbours THEN 'confirmed' ELSE 'isolated' END
        AS verdict
FROM days a LEFT JOIN days b ON a.parameter = b.parameter AND a.date = b.date AND a.location_id <> b.location_id
    AND 2 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) <= 25
WHERE a.removed > 0
GROUP BY a.location_id, a.parameter, a.date, a.removed, a.peak_value
