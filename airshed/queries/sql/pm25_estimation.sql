WITH particles AS (
    SELECT location_id, date, country_code,
        max(daily_mean) FILTER (parameter = 'pm10') AS pm10, max(daily_mean) FILTER (parameter = 'pm25') AS pm25
    FROM station_daily_means GROUP BY ALL
),
fits AS (
    SELECT country_code, grouping(country_code) = 1 AS is_pooled,
        regr_intercept(pm25, pm10) AS a, regr_slope(pm25, pm10) AS b
    FROM particles WHERE pm10 IS NOT NULL AND pm25 IS NOT NULL
    GROUP BY ROLLUP (country_code) HAVING count(*) >= 30 AND count(DISTINCT pm10) > 1
),
guesses AS (
    SELECT location_id, date, pm10, a + b * pm10 AS own,
        (SELECT a FROM fits WHERE is_pooled) + (SELECT b FROM fits WHERE is_pooled) * pm10 AS pooled
    FROM particles LEFT JOIN fits USING (country_code) WHERE pm10 IS NOT NULL AND pm25 IS NULL
)
SELECT location_id, date, pm10,
    CASE WHEN own IS NOT NULL THEN 'country' WHEN pooled IS NOT NULL THEN 'pooled' ELSE 'none' END AS model,
    CASE WHEN model <> 'none' THEN greatest(coalesce(own, pooled), 0) END AS pm25_estimate
FROM guesses
