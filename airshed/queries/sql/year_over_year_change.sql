SELECT country_code, country_name, year, month, parameter, mean, previous_mean,
    mean / nullif(previous_mean, 0) AS mean_ratio, pct_above_who, previous_pct_above_who
FROM monthly_country_aggregates
LEFT JOIN (
    SELECT country_code, country_name, year + 1 AS year, month, parameter,
        mean AS previous_mean, pct_above_who AS previous_pct_above_who
    FROM monthly_country_aggregates
) USING (country_code, country_name, year, month, parameter)
