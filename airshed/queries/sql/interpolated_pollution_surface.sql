WITH near AS (
    SELECT location_id, grid_lat, grid_lon, 2 * 6371 * asin(sqrt(sin(radians(grid_lat - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(grid_lat)) * sin(radians(grid_lon - longitude) / 2) ** 2)) AS km
    FROM clean_stations, (SELECT range / 4 AS grid_lat FROM range(120, 300)), (SELECT range / 4 AS grid_lon FROM range(-120, 200))
    WHERE abs(grid_lat - latitude) < 1
)
SELECT grid_lat, grid_lon, parameter, year, count(*) AS stations, min(km) AS nearest_km,
    sum(annual_mean / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS estimate
FROM near JOIN annual_exceedance_days USING (location_id)
WHERE km <= 50
GROUP BY ALL
