WITH passing AS (SELECT * FROM judged_readings WHERE reason IS NULL),
fences AS (
    SELECT location_id, parameter, count(*) AS readings,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
    FROM passing GROUP BY location_id, parameter
)
SELECT fences.*, count(*) FILTER (value < low_fence) AS below, count(*) FILTER (value > high_fence) AS above
FROM fences JOIN passing USING (location_id, parameter)
GROUP BY ALL
