SELECT location_id, parameter, year(date)::INT AS year, country_code,
    count(*) AS days_observed, count(*) FILTER (above_who = 1) AS days_above, 100 * avg(above_who) AS pct_days_above,
    avg(daily_mean) AS annual_mean, quantile_cont(daily_mean, 0.99) AS p99
FROM station_daily_means
GROUP BY ALL
