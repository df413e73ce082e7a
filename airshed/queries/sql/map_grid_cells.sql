SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, parameter, year,
    count(*) AS stations, avg(annual_mean) AS mean_value, max(annual_mean) AS max_station_mean,
    sum(days_observed)::BIGINT AS station_days, 100 * sum(days_above) / sum(days_observed) AS pct_days_above
FROM annual_exceedance_days JOIN clean_stations USING (location_id)
GROUP BY ALL
