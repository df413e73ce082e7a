SELECT country_code, country_name, year(date)::INT AS year, month(date)::INT AS month, parameter,
    count(*) AS count, avg(value) AS mean, max(value) AS max, 100 * avg(above_who) AS pct_above_who
FROM plausible_readings
WHERE country_code IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL
