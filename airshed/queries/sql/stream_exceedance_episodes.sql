SELECT location_id, parameter, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date)::INT AS days,
    count(*) AS alerts, max(value) AS peak_value
FROM (
    SELECT *, date - dense_rank() OVER (PARTITION BY location_id, parameter ORDER BY date)::INT AS run
    FROM accepted_deliveries WHERE above_who = 1
)
GROUP BY location_id, parameter, run
