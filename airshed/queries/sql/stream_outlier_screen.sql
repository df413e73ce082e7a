SELECT delivery_id, location_id, parameter, date, value, high_fence, CASE
    WHEN high_fence IS NULL THEN 'no_history'
    WHEN value < low_fence THEN 'low'
    WHEN value > high_fence THEN 'high'
    ELSE 'ok'
END AS verdict
FROM accepted_deliveries LEFT JOIN outlier_fences USING (location_id, parameter)
