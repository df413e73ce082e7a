SELECT location_id, parameter, count(*) AS pairs, count(DISTINCT month)::INT AS calendar_months,
    median((later.month_mean - earlier.month_mean) / (later.year - earlier.year)) AS slope_per_year
FROM station_monthly_means AS earlier JOIN station_monthly_means AS later USING (location_id, parameter, month)
WHERE earlier.year < later.year
GROUP BY ALL
