SELECT if(weather_code = 0, 'Sunny', 'Non-Sunny') AS weather_type, count(*) AS day_count,
    avg(ridership) AS avg_ridership, avg(vol) AS avg_traffic
FROM {{rows weather_days}}
JOIN {{rows ridership_daily_load}} USING (date)
JOIN {{rows traffic_daily_load}} USING (date)
GROUP BY ALL
