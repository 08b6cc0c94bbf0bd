SELECT state, clear_readings, avg(carbon_kg) AS avg_carbon_kg
FROM {{rows carbon_estimates}} JOIN {{rows weather_by_state}} USING (state)
GROUP BY ALL
