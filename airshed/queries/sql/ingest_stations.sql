SELECT location_id, station_name, city, country_code, country_name, latitude, longitude, page, page_pos
FROM listed_locations
WHERE in_europe AND monitor AND latitude <> 0 AND list_has_any(parameter_ids, [1, 2, 3, 5])
