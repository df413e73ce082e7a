SELECT location_id, parameter, date - back::INT AS window_start, date - back::INT + 6 AS window_end,
    count(*) AS readings, avg(value) AS mean_value, max(value) AS max_value,
    count(*) FILTER (above_who = 1) AS readings_above
FROM (SELECT *, unnest(range(7)) AS back FROM stream_reading_upsert)
GROUP BY ALL
