SELECT ['country_season', 'country', 'season', 'overall'][grouping(r.country_code, r.season) + 1] AS level,
    coalesce(r.country_code, 'ALL') AS country_code, coalesce(r.season, 'ALL') AS season, parameter,
    count(*) AS readings, avg(value) AS mean, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS p75, 100 * avg(above_who) AS pct_above_who
FROM clean_measurements AS r
GROUP BY parameter, CUBE (r.country_code, r.season)
HAVING r.country_code IS NOT NULL OR grouping(r.country_code) = 1
