SELECT site_id, observed_at, precipitation_mm, streamflow_cfs,
    lag(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY observed_at) AS previous_cfs
FROM {{rows hourly_conditions_load}} JOIN {{rows streamflow_load}} USING (latitude, longitude, observed_at)
WHERE precipitation_mm IS NOT NULL AND streamflow_cfs IS NOT NULL
