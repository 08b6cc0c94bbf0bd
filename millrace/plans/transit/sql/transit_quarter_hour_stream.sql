SELECT transit_system, route_id, time_bucket(INTERVAL 15 MINUTES, recorded_at) AS window_start,
    count(*) AS prediction_count, avg(wait_minutes) AS avg_wait_minutes, max(wait_minutes) AS max_wait_minutes
FROM {{rows transit_analysis_view}}
WHERE data_type = 'prediction' AND wait_minutes <= 60
GROUP BY ALL
