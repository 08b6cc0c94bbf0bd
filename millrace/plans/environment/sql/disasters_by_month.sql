SELECT strftime(occurred_at, '%Y-%m') AS month, count(*) AS disaster_count
FROM {{rows disaster_nearest_weather}}
GROUP BY ALL
