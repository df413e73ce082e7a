SELECT
    CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') THEN try_strptime(left(date, 10), '%Y-%m-%d')::DATE END AS date,
    location_id, station_name, city, country_code, country_name,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    lower(regexp_replace(parameter, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS parameter,
    if(isnan(value), NULL, value) AS value,
    unit,
    raw.date AS raw_date,
    raw.parameter AS raw_parameter
FROM measurements_daily AS raw
