WITH typed AS (
    SELECT * REPLACE (
        if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude
    )
    FROM stations
)
SELECT *, CASE
    WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
    WHEN ingest_seq > min(ingest_seq) FILTER (latitude + longitude IS NOT NULL) OVER (PARTITION BY location_id)
        THEN 'repeat'
    WHEN latitude NOT BETWEEN 34 AND 72 OR longitude NOT BETWEEN -25 AND 45 THEN 'outside_box'
END AS reason
FROM typed
