SELECT a.country_code, parameter, year,
    row_number() OVER (
        PARTITION BY a.country_code, parameter, year ORDER BY round(annual_mean, 8) DESC, location_id
    )::INT AS place,
    location_id, station_name, annual_mean, days_observed, days_above
FROM annual_exceedance_days AS a JOIN clean_stations USING (location_id)
WHERE a.country_code IS NOT NULL AND days_observed >= 30
QUALIFY place <= 3
