SELECT country_code, parameter, date, count(*) AS stations, count(*) FILTER (above_who = 1) AS stations_above,
    avg(daily_mean) AS mean_value, median(daily_mean) AS median_value, max(daily_mean) AS max_value
FROM station_daily_means
WHERE country_code IS NOT NULL
GROUP BY ALL
