SELECT transit_system, day_type, hour_of_day, count(*) AS prediction_count, avg(wait_minutes) AS avg_wait_minutes,
    stddev_samp(wait_minutes) AS stddev_wait_minutes,
    stddev_wait_minutes / nullif(avg_wait_minutes, 0) AS prediction_variability,
    CASE
        WHEN round(prediction_variability, 9) < 0.1 THEN 'Very Reliable'
        WHEN round(prediction_variability, 9) < 0.25 THEN 'Reliable'
        WHEN round(prediction_variability, 9) < 0.5 THEN 'Moderately Reliable'
        WHEN round(prediction_variability, 9) < 1 THEN 'Less Reliable'
        ELSE 'Unreliable'
    END AS reliability_category
FROM {{rows transit_analysis_view}}
WHERE data_type = 'prediction' AND wait_minutes <= 60
GROUP BY transit_system, day_type, hour_of_day
HAVING prediction_count > 10
