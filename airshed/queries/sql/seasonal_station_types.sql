WITH levels AS (
    SELECT location_id, max(winter_mean) FILTER (parameter = 'pm25') AS winter_pm25,
        max(summer_mean) FILTER (parameter = 'o3') AS summer_o3
    FROM station_pollutant_stats GROUP BY ALL
),
judged AS (
    SELECT *, winter_pm25 > quantile_cont(winter_pm25, 0.75) OVER () AS smog,
        summer_o3 > quantile_cont(summer_o3, 0.75) OVER () AS ozone
    FROM levels
)
SELECT location_id, winter_pm25, summer_o3, CASE
    WHEN coalesce(winter_pm25, summer_o3) IS NULL THEN 'unknown'
    WHEN smog AND ozone THEN 'both'
    WHEN smog THEN 'smog'
    WHEN ozone THEN 'photochemical'
    ELSE 'neither'
END AS station_type
FROM judged
