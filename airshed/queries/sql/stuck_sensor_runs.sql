WITH marked AS (
    SELECT *, lag(date) OVER w + 1 IS DISTINCT FROM date AS opens
    FROM (SELECT DISTINCT location_id, parameter, date, value, above_who FROM clean_measurements)
    JOIN (SELECT location_id, parameter, date, readings FROM station_daily_means) USING (location_id, parameter, date)
    WINDOW w AS (PARTITION BY location_id, parameter, value ORDER BY date)
)
SELECT location_id, parameter, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    value, max(above_who) AS above_who, avg(readings) AS readings_per_day
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY location_id, parameter, value ORDER BY date) AS run FROM marked)
GROUP BY location_id, parameter, value, run
HAVING count(*) >= 7
