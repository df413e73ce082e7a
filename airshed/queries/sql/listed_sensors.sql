SELECT * EXCLUDE (sensor), (sensor ->> 'id')::BIGINT AS sensor_id, 'sensors/' || sensor_id || '/days' AS endpoint,
    (sensor ->> '$.parameter.id')::BIGINT AS parameter_id, sensor ->> '$.parameter.name' AS parameter,
    coalesce(sensor ->> '$.parameter.units', 'µg/m³') AS unit
FROM (SELECT * EXCLUDE (sensors), unnest(sensors) AS sensor FROM listed_locations WHERE monitor AND latitude <> 0)
