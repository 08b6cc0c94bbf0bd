SELECT * FROM {{rows disaster_nearest_weather}} ORDER BY wind_gusts DESC NULLS LAST, file_id, position LIMIT 5
