SELECT location_id, parameter, sum(n)::BIGINT AS readings, count(*) AS days,
    count(*) FILTER (n > 1) AS multi_row_days, count(*) FILTER (different > 1) AS conflicting_days,
    sum(n - different)::BIGINT AS exact_repeats, max(spread) AS widest_spread
FROM (
    SELECT location_id, parameter, date,
        count(*) AS n, count(DISTINCT value) AS different, max(value) - min(value) AS spread
    FROM clean_measurements GROUP BY ALL
)
GROUP BY ALL
