SELECT location_id,
    max(value) FILTER (feature = 'mean_no2') AS mean_no2,
    max(value) FILTER (feature = 'mean_o3') AS mean_o3,
    max(value) FILTER (feature = 'mean_pm10') AS mean_pm10,
    max(value) FILTER (feature = 'mean_pm25') AS mean_pm25,
    max(value) FILTER (feature = 'std_no2') AS std_no2,
    max(value) FILTER (feature = 'std_o3') AS std_o3,
    max(value) FILTER (feature = 'std_pm10') AS std_pm10,
    max(value) FILTER (feature = 'std_pm25') AS std_pm25,
    max(value) FILTER (feature = 'winter_no2') AS winter_no2,
    max(value) FILTER (feature = 'winter_o3') AS winter_o3,
    max(value) FILTER (feature = 'winter_pm10') AS winter_pm10,
    max(value) FILTER (feature = 'winter_pm25') AS winter_pm25,
    max(value) FILTER (feature = 'summer_no2') AS summer_no2,
    max(value) FILTER (feature = 'summer_o3') AS summer_o3,
    max(value) FILTER (feature = 'summer_pm10') AS summer_pm10,
    max(value) FILTER (feature = 'summer_pm25') AS summer_pm25,
    station_name, city, country_code, country_name, latitude, longitude
FROM extended_profile_cells JOIN clean_stations USING (location_id)
GROUP BY ALL
