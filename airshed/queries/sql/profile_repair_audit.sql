SELECT profile, feature, count(*) AS profiles,
    count(*) FILTER (measured IS NULL AND fill_value IS NOT NULL) AS imputed, fill_value,
    count(*) FILTER (coalesce(measured, fill_value) > cap_value + 1e-12) AS capped, cap_value
FROM (
    SELECT 'simple' AS profile, * FROM simple_profile_cells
    UNION ALL BY NAME
    SELECT 'extended' AS profile, * FROM extended_profile_cells
)
GROUP BY ALL
