SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude,
    raw_parameter AS parameter, value, unit
FROM parsed_readings
