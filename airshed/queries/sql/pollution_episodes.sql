SELECT location_id, parameter, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    avg(daily_mean) AS mean_value, max(daily_mean) AS peak_value,
    first(date ORDER BY daily_mean DESC, date) AS peak_date
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY location_id, parameter ORDER BY date)::INT AS run
    FROM station_daily_means WHERE above_who = 1
)
GROUP BY location_id, parameter, run
