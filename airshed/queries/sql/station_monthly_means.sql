SELECT location_id, parameter, year(date)::INT AS year, month(date)::INT AS month,
    count(*) AS days, avg(daily_mean) AS month_mean
FROM station_daily_means
GROUP BY ALL
