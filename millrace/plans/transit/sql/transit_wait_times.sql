SELECT transit_system, time_period, count(*) AS total_predictions, avg(wait_minutes) AS avg_wait_minutes,
    min(wait_minutes) AS min_wait_minutes, max(wait_minutes) AS max_wait_minutes,
    stddev_samp(wait_minutes) AS stddev_wait_minutes
FROM {{rows transit_analysis_view}}
WHERE wait_minutes <= 60
GROUP BY ALL
