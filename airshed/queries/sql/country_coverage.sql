SELECT false AS is_total, country_code, country_name,
    (SELECT count(*) FROM stations WHERE country_code = c.country_code) AS station_rows,
    (SELECT count(*) FROM measurements_daily WHERE country_code = c.country_code) AS readings
FROM country_config AS c
UNION ALL
SELECT true, 'TOTAL', 'TOTAL', (SELECT count(*) FROM stations), (SELECT count(*) FROM measurements_daily)
