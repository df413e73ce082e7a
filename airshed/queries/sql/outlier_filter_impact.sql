SELECT country_code, year(date)::INT AS year, parameter,
    count(*) AS readings_before, count(*) FILTER (kept) AS readings_after,
    count(*) FILTER (above_who = 1) AS above_before, count(*) FILTER (above_who = 1 AND kept) AS above_after,
    avg(value) AS mean_before, avg(value) FILTER (kept) AS mean_after,
    max(value) AS max_before, max(value) FILTER (kept) AS max_after
FROM (
    SELECT *, value BETWEEN low_fence AND high_fence AS kept
    FROM plausible_readings JOIN outlier_fences USING (location_id, parameter)
)
WHERE country_code IS NOT NULL
GROUP BY ALL
