SELECT location_id, parameter, min(date) AS first_date, max(date) AS last_date, count(*) AS days_observed,
    100 * count(*) / 1461 AS coverage_pct, count(*) FILTER (gap > 0) AS gaps,
    coalesce(max(gap), 0)::INT AS longest_gap_days,
    first(previous + 1 ORDER BY gap DESC, date) FILTER (gap > 0) AS longest_gap_start
FROM (
    SELECT *, lag(date) OVER (PARTITION BY location_id, parameter ORDER BY date) AS previous, date - previous - 1 AS gap
    FROM station_daily_means
)
GROUP BY location_id, parameter
