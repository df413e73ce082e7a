SELECT location_id, station_name, city, country_code, country_name, latitude, longitude,
    max(value) FILTER (feature = 'no2') AS no2,
    max(value) FILTER (feature = 'o3') AS o3,
    max(value) FILTER (feature = 'pm10') AS pm10,
    max(value) FILTER (feature = 'pm25') AS pm25
FROM simple_profile_cells
GROUP BY ALL
