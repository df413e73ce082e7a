SELECT location_id, parameter, date, s.country_code, count(*) AS readings,
    CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS daily_mean,
    min(value) AS daily_min, max(value) AS daily_max, (daily_mean > min(guideline))::INT AS above_who
FROM clean_measurements JOIN clean_stations AS s USING (location_id) JOIN pollutant_limits USING (parameter)
GROUP BY location_id, parameter, date, s.country_code
