SELECT location_id, feature, value,
    CASE WHEN min(value) OVER w < max(value) OVER w THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w
        ELSE 0 END AS z
FROM extended_profile_cells
WINDOW w AS (PARTITION BY feature)
