SELECT count(*) AS disaster_count, avg(temperature_c) AS avg_temp, avg(wind_speed) AS avg_wind,
    avg(precipitation_mm) AS avg_precipitation
FROM {{rows disaster_nearest_weather}}
