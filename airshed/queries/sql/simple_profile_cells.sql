WITH kept AS (
    SELECT * FROM raw_station_profiles SEMI JOIN clean_stations USING (location_id)
    WHERE list_count([no2, o3, pm10, pm25]) >= 2
),
cells AS (SELECT * FROM kept UNPIVOT INCLUDE NULLS (measured FOR feature IN (no2, o3, pm10, pm25))),
filled AS (SELECT *, quantile_cont(measured, 0.5) OVER (PARTITION BY feature) AS fill_value FROM cells),
capped AS (
    SELECT *, quantile_cont(coalesce(measured, fill_value), 0.995) OVER (PARTITION BY feature) AS cap_value FROM filled
)
SELECT *, least(coalesce(measured, fill_value), cap_value) AS value FROM capped
