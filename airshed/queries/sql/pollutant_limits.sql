-- Daily guideline and physical ceiling of each pollutant, in µg/m³.
SELECT * FROM (VALUES ('no2', 25, 2000), ('o3', 100, 500), ('pm10', 45, 2000), ('pm25', 15, 1000))
    AS limits(parameter, guideline, ceiling)
