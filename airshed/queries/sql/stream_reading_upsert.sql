SELECT sensor_id, date, delivery_id, location_id, parameter, value, unit, above_who,
    count(*) OVER (PARTITION BY sensor_id, date) AS versions
FROM accepted_deliveries
QUALIFY row_number() OVER (PARTITION BY sensor_id, date ORDER BY received_at DESC, delivery_id DESC) = 1
