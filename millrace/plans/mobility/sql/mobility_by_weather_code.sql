SELECT weather_code, if(weather_code = 0, 'Sunny', 'Non-Sunny') AS weather_type, count(*) AS day_count,
    avg(mean_temp) AS avg_temp, avg(precipitation_sum) AS avg_precip, avg(ridership) AS avg_ridership,
    avg(vol) AS avg_traffic
FROM {{rows mobility_warehouse_load}}
WHERE has_weather AND ridership IS NOT NULL
GROUP BY ALL
