SELECT *, (
    SELECT nullif(countries_id, 0) FROM api_countries WHERE code = country_code ORDER BY list_pos LIMIT 1
) AS countries_id
FROM country_config
