WITH sent AS (
    SELECT *, count(*) AS copies, (epoch_us(received_at) - epoch_us(period_start)) / 3.6e9 - 24 AS delay
    FROM (SELECT delivery_id, sensor_id, received_at, period_start FROM reading_feed)
    GROUP BY delivery_id, sensor_id, received_at, period_start
)
SELECT sensor_id, count(*) AS deliveries, sum(copies - 1)::BIGINT AS replays,
    count(period_start) - count(DISTINCT make_timestamp(epoch_us(period_start))::DATE) AS revisions,
    count(*) FILTER (delay > 48) AS late, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours,
    make_timestamp(epoch_us(max(received_at)))::DATE AS last_heard
FROM sent
GROUP BY sensor_id
