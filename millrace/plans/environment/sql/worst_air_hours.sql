SELECT hour(observed_at) AS hour_of_day, avg(pm2_5) AS avg_pm2_5, avg(ozone) AS avg_ozone
FROM {{rows hourly_conditions_load}}
WHERE pm2_5 IS NOT NULL
GROUP BY ALL
ORDER BY round(avg_pm2_5, 6) DESC, hour_of_day
LIMIT 5
