SELECT lat, lng, count(*) AS disaster_count
FROM {{rows disaster_nearest_weather}}
GROUP BY ALL
ORDER BY disaster_count DESC, lat, lng
LIMIT 10
