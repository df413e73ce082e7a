SELECT country_code, country_name, year, month, parameter,
    coalesce(b.count, 0) AS basic_count, coalesce(f.count, 0) AS full_count, full_count - basic_count AS count_change,
    b.mean AS basic_mean, f.mean AS full_mean, b.median AS basic_median, f.median AS full_median
FROM preprocess_basic_run AS b
FULL JOIN monthly_country_aggregates AS f USING (country_code, country_name, year, month, parameter)
