SELECT site_id, observed_at, temperature_c, precipitation_mm, pm2_5, ozone, streamflow_cfs, previous_cfs
FROM {{rows hourly_conditions_load}} JOIN {{rows streamflow_load}} USING (latitude, longitude, observed_at)
WHERE precipitation_mm > 2 AND pm2_5 > 25
