SELECT location_id, parameter, latitude, longitude, delivery_id, date, value, above_who,
    (max(date) OVER () - date)::INT AS days_behind
FROM accepted_deliveries JOIN clean_stations USING (location_id)
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter ORDER BY date DESC, received_at DESC, delivery_id DESC
) = 1
