SELECT location_id, parameter, date, daily_mean,
    avg(daily_mean) OVER short AS mean_7d, (count(*) OVER short)::INT AS days_7d,
    avg(daily_mean) OVER long AS mean_30d, (count(*) OVER long)::INT AS days_30d
FROM station_daily_means
WINDOW short AS (PARTITION BY location_id, parameter ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    long AS (PARTITION BY location_id, parameter ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
