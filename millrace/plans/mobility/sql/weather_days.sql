SELECT CAST({{instant day->>'$'}} AS DATE) AS date,
    {{number doc->'$.daily.temperature_2m_mean'->>(n - 1)}} AS mean_temp,
    {{whole doc->'$.daily.weather_code'->>(n - 1)}} AS weather_code,
    {{number doc->'$.daily.precipitation_sum'->>(n - 1)}} AS precipitation_sum
FROM {{files daily_weather}}, {{each doc->'$.daily.time'}} AS days(day, n)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
