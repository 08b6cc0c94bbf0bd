WITH disasters AS (
    SELECT file_id, n AS position, r->>'event_type' AS event_type, {{number r->>'lat'}} AS lat,
        {{number r->>'lng'}} AS lng, {{instant r->>'date'}} AS occurred_at
    FROM {{files disasters}}, {{each doc->'result'}} AS results(r, n)
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT disasters.*, observed_at AS weather_at, temperature_c, precipitation_mm, wind_speed, wind_gusts, weather_code
FROM disasters
LEFT JOIN (FROM {{rows hourly_conditions_load}} WHERE has_weather) ON latitude = lat AND longitude = lng
    AND CAST(observed_at AS DATE) BETWEEN CAST(occurred_at AS DATE) AND CAST(occurred_at AS DATE) + 1
QUALIFY row_number() OVER (
    PARTITION BY file_id, position ORDER BY abs(epoch_us(observed_at) - epoch_us(occurred_at)), observed_at
) = 1
