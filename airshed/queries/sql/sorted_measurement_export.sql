SELECT rank() OVER (ORDER BY country_code NULLS LAST, location_id NULLS LAST, date NULLS LAST) AS sort_rank,
    country_code, location_id, date, parameter, value
FROM typed_readings
