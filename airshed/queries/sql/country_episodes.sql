WITH runs AS (
    SELECT *, date - row_number() OVER (PARTITION BY country_code, parameter ORDER BY date)::INT AS run
    FROM country_daily_series WHERE stations_above > stations / 2
)
SELECT country_code, parameter, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date)::INT AS days,
    max(mean_value) AS peak_mean, count(DISTINCT location_id) FILTER (above_who = 1) AS stations_affected
FROM runs JOIN station_daily_means USING (country_code, parameter, date)
GROUP BY country_code, parameter, run
