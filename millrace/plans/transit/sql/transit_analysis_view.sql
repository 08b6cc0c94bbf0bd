SELECT *, hour(recorded_at) AS hour_of_day, dayofweek(recorded_at) + 1 AS day_of_week,
    if(isodow(recorded_at) >= 6, 'Weekend', 'Weekday') AS day_type,
    CASE
        WHEN hour_of_day BETWEEN 6 AND 9 THEN 'Morning Peak'
        WHEN hour_of_day BETWEEN 16 AND 19 THEN 'Evening Peak'
        ELSE 'Off-Peak'
    END AS time_period,
    if(arrival_time > recorded_at, (epoch_us(arrival_time) - epoch_us(recorded_at)) // 60000000, NULL) AS wait_minutes
FROM {{rows transit_movements}}
WHERE arrival_time IS NOT NULL
