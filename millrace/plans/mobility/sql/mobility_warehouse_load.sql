SELECT date, ridership, vol, weather.date IS NOT NULL AS has_weather, mean_temp, weather_code, precipitation_sum
FROM {{rows ridership_daily_load}}
FULL JOIN {{rows traffic_daily_load}} USING (date)
FULL JOIN {{rows weather_days}} AS weather USING (date)
