SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude, parameter, value, unit,
    year(date)::INT AS year, month, season, above_who
FROM plausible_readings
JOIN outlier_fences USING (location_id, parameter)
JOIN month_seasons ON month = month(date)
WHERE value BETWEEN low_fence AND high_fence
