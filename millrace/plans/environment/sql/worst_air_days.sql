SELECT latitude, longitude, CAST(observed_at AS DATE) AS date, avg(pm2_5) AS avg_pm2_5, avg(temperature_c) AS avg_temp,
    avg(wind_speed) AS avg_wind
FROM {{rows hourly_conditions_load}}
WHERE has_weather AND has_air
GROUP BY latitude, longitude, date
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY round(avg_pm2_5, 6) DESC NULLS LAST, date) <= 5
