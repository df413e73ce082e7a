SELECT location_id, parameter, count(*) AS readings, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    count(*) FILTER (season = 'Zima') AS winter_readings, avg(value) FILTER (season = 'Zima') AS winter_mean,
    count(*) FILTER (season = 'Lato') AS summer_readings, avg(value) FILTER (season = 'Lato') AS summer_mean
FROM clean_measurements
GROUP BY ALL
