SELECT event_type, count(*) AS disaster_count, avg(wind_speed) AS avg_wind, max(wind_speed) AS max_wind
FROM {{rows disaster_nearest_weather}}
GROUP BY ALL
