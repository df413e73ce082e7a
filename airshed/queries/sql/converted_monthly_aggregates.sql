WITH converted AS (
    SELECT * REPLACE (value * CASE
        WHEN unit = 'ppm' AND parameter = 'no2' THEN 46005.5 / 24.055
        WHEN unit = 'ppm' AND parameter = 'o3' THEN 47998.2 / 24.055
        ELSE 1
    END AS value)
    FROM parsed_readings SEMI JOIN clean_stations USING (location_id)
),
passing AS (
    SELECT *, quantile_cont(value, 0.25) OVER series AS q1, quantile_cont(value, 0.75) OVER series AS q3
    FROM converted JOIN pollutant_limits USING (parameter)
    WHERE year(date) BETWEEN 2022 AND 2025 AND value BETWEEN 0 AND ceiling
    WINDOW series AS (PARTITION BY location_id, parameter)
)
SELECT country_code, country_name, year(date)::INT AS year, month, season, parameter,
    avg(value) AS mean, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
    max(value) AS max, count(*) AS count, 100 * avg((value > guideline)::INT) AS pct_above_who
FROM passing JOIN month_seasons ON month = month(date)
WHERE country_code IS NOT NULL AND country_name IS NOT NULL AND value BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
GROUP BY ALL
