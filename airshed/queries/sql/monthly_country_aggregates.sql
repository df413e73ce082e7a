SELECT country_code, country_name, year, month, season, parameter,
    avg(value) AS mean, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
    max(value) AS max, count(*) AS count, 100 * avg(above_who) AS pct_above_who
FROM clean_measurements
WHERE country_code IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL
