SELECT message_id, doc->>'type' AS reading_type, doc->>'$.data.city' AS city,
    to_timestamp({{number doc->>'$.data.timestamp'}}) AS observed_at,
    if(reading_type = 'weather', {{number doc->>'$.data.temperature'}}, NULL) AS temperature,
    if(reading_type = 'weather', {{whole doc->>'$.data.humidity'}}, NULL) AS humidity,
    CASE WHEN temperature < 10 THEN 'Cold' WHEN temperature < 25 THEN 'Moderate' WHEN temperature >= 25 THEN 'Hot' END
        AS temperature_category,
    CAST(if(reading_type = 'weather', if(humidity > 80, 1, 0), NULL) AS BIGINT) AS high_humidity_flag,
    if(reading_type = 'air_quality', {{whole doc->>'$.data.aqi'}}, NULL) AS aqi,
    CASE
        WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
        WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
        WHEN aqi <= 300 THEN 'Very Unhealthy' WHEN aqi > 300 THEN 'Hazardous'
    END AS aqi_category
FROM {{messages climate}}
WHERE reading_type IN ('weather', 'air_quality')
