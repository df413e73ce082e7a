WITH outcomes AS (
    SELECT country_code, CASE
        WHEN NOT monitor THEN 'not_official'
        WHEN coalesce(latitude, 0) = 0 THEN 'no_position'
        WHEN list_has_any(parameter_ids, [1, 2, 3, 5]) THEN 'selected'
        ELSE 'no_wanted_sensor'
    END AS outcome
    FROM listed_locations
)
SELECT country_code, countries_id, count(outcome) AS listed,
    count(*) FILTER (outcome = 'not_official') AS not_official,
    count(*) FILTER (outcome = 'no_position') AS no_position,
    count(*) FILTER (outcome = 'no_wanted_sensor') AS no_wanted_sensor,
    count(*) FILTER (outcome = 'selected') AS selected
FROM resolved_countries LEFT JOIN outcomes USING (country_code)
WHERE in_europe
GROUP BY ALL
