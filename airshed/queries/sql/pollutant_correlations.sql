SELECT location_id, a.parameter AS parameter_a, b.parameter AS parameter_b, count(*) AS shared_days,
    nullif(corr(a.daily_mean, b.daily_mean), 'NaN') AS correlation,
    count(*) FILTER (a.above_who = 1 AND b.above_who = 1) AS both_above_days
FROM station_daily_means AS a JOIN station_daily_means AS b USING (location_id, date)
WHERE a.parameter < b.parameter
GROUP BY ALL
HAVING count(*) >= 30
