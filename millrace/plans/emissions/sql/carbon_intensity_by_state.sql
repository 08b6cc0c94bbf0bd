WITH estimates AS (SELECT *, avg(intensity) OVER () AS national_avg FROM {{rows carbon_estimates}})
SELECT state, avg(intensity) AS kg_per_mwh, national_avg, kg_per_mwh - national_avg AS deviation, avg_temp,
    clear_readings
FROM estimates JOIN {{rows weather_by_state}} USING (state)
GROUP BY state, national_avg, avg_temp, clear_readings
