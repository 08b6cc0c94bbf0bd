WITH days AS (SELECT *, quantile_cont(ridership, 0.1) OVER () AS threshold FROM {{rows ridership_daily_load}})
SELECT date, ridership, threshold, mean_temp, precipitation_sum, weather_code
FROM days JOIN {{rows weather_days}} USING (date)
WHERE ridership <= threshold
