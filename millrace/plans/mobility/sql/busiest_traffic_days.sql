SELECT date, vol, mean_temp, weather_code, precipitation_sum
FROM {{rows traffic_daily_load}} JOIN {{rows weather_days}} USING (date)
ORDER BY vol DESC NULLS LAST, date
LIMIT 10
