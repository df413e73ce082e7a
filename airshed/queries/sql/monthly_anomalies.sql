SELECT *, month_mean / nullif(usual_mean, 0) AS anomaly_ratio
FROM (
    SELECT own.*, count(*)::INT - 1 AS other_years, avg(other.month_mean) FILTER (other.year <> own.year) AS usual_mean
    FROM station_monthly_means AS own JOIN station_monthly_means AS other USING (location_id, parameter, month)
    GROUP BY ALL
)
