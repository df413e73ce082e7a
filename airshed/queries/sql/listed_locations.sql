SELECT (entry ->> 'id')::BIGINT AS location_id, entry ->> 'name' AS station_name, entry ->> 'locality' AS city,
    country_code, country_name,
    (entry ->> '$.coordinates.latitude')::DOUBLE AS latitude,
    (entry ->> '$.coordinates.longitude')::DOUBLE AS longitude,
    page, page_pos, monitor, in_europe, in_global,
    json_extract(entry, '$.sensors[*]') AS sensors,
    list_sort(list_distinct(json_extract_string(entry, '$.sensors[*].parameter.id')::BIGINT[])) AS parameter_ids
FROM page_entries JOIN resolved_countries USING (countries_id)
