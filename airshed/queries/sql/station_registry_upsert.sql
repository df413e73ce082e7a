SELECT *, 'untouched' AS outcome FROM clean_stations ANTI JOIN downloaded_clean_stations USING (location_id)
UNION ALL
SELECT fresh.*, CASE
    WHEN held.location_id IS NULL THEN 'inserted'
    WHEN fresh IS NOT DISTINCT FROM held THEN 'unchanged'
    ELSE 'updated'
END
FROM downloaded_clean_stations AS fresh LEFT JOIN clean_stations AS held ON fresh.location_id = held.location_id
