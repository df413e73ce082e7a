WITH steps AS (
    SELECT unnest(range(1, 10))::INT AS step, unnest([
        'bad_date', 'missing_value', 'unknown_parameter', 'out_of_window', 'negative', 'above_ceiling',
        'no_station_id', 'outlier', 'invalid_station'
    ]) AS reason
),
counted AS (
    SELECT step, reason, count(rejected.reason) AS rows_removed, (SELECT count(*) FROM measurements_daily) AS loaded
    FROM steps LEFT JOIN rejected_measurements AS rejected USING (reason) GROUP BY step, reason
),
running AS (SELECT *, (loaded - sum(rows_removed) OVER (ORDER BY step))::BIGINT AS rows_out FROM counted)
SELECT step, reason, rows_out + rows_removed AS rows_in, rows_removed, rows_out,
    100 * rows_removed / nullif(loaded, 0) AS pct_of_input
FROM running
