SELECT location_id, parameter, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
    avg(daily_mean) AS mean_value, regr_slope(daily_mean, t) AS slope_per_year,
    CASE WHEN min(daily_mean) < max(daily_mean) THEN regr_r2(daily_mean, t) END AS r_squared
FROM (SELECT *, (date - DATE '2022-01-01') / 365.25 AS t FROM station_daily_means)
GROUP BY location_id, parameter
HAVING count(*) >= 30
