WITH underlain AS (
    SELECT location_id, 'mean_' || parameter AS feature, mean_value AS measured FROM station_pollutant_stats
    UNION ALL SELECT location_id, 'std_' || parameter, std_value FROM station_pollutant_stats
    UNION ALL SELECT location_id, 'winter_' || parameter, winter_mean FROM station_pollutant_stats
        WHERE winter_readings > 0
    UNION ALL SELECT location_id, 'summer_' || parameter, summer_mean FROM station_pollutant_stats
        WHERE summer_readings > 0
),
blocks AS (
    SELECT location_id, unnest(['mean_', 'std_', 'winter_', 'summer_']) AS prefix
    FROM underlain GROUP BY location_id HAVING count(measured) >= (SELECT count(DISTINCT feature) // 2 FROM underlain)
),
cells AS (
    SELECT * FROM (SELECT location_id, prefix || unnest(['no2', 'o3', 'pm10', 'pm25']) AS feature FROM blocks)
    LEFT JOIN underlain USING (location_id, feature)
),
filled AS (SELECT *, quantile_cont(measured, 0.5) OVER (PARTITION BY feature) AS fill_value FROM cells),
capped AS (
    SELECT *, quantile_cont(coalesce(measured, fill_value), 0.995) OVER (PARTITION BY feature) AS cap_value FROM filled
)
SELECT *, least(coalesce(measured, fill_value), cap_value) AS value FROM capped
