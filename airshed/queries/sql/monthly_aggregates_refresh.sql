WITH passing AS (
    SELECT *, (value > guideline)::INT AS above_who FROM measurement_upsert JOIN pollutant_limits USING (parameter)
),
quartiles AS (
    SELECT location_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM passing GROUP BY ALL
),
kept AS (
    SELECT * FROM passing JOIN quartiles USING (location_id, parameter)
    WHERE value BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
)
SELECT country_code, country_name, year(date)::INT AS year, month, season, parameter,
    avg(value) AS mean, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
    max(value) AS max, count(*) AS count, 100 * avg(above_who) AS pct_above_who
FROM kept JOIN month_seasons ON month = month(date)
WHERE country_code IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL
