SELECT location_id, parameter, count(*) AS readings, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    avg(value) FILTER (month(date) IN (12, 1, 2)) AS winter_mean,
    avg(value) FILTER (month(date) IN (6, 7, 8)) AS summer_mean
FROM plausible_readings
GROUP BY ALL
