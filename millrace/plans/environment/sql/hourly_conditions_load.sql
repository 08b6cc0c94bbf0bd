WITH entries AS (
    SELECT feed, latitude, longitude, CAST(try_strptime(hour, '%Y-%m-%dT%H:%M') AS TIMESTAMPTZ) AS observed_at,
        hourly.temperature_2m[n] AS temperature_c, hourly.precipitation[n] AS precipitation_mm,
        hourly.wind_speed_10m[n] AS wind_speed, hourly.wind_gusts_10m[n] AS wind_gusts,
        CAST(hourly.weather_code[n] AS BIGINT) AS weather_code, hourly.pm2_5[n] AS pm2_5, hourly.ozone[n] AS ozone
    FROM (SELECT *, unnest(hourly.time) AS hour, generate_subscripts(hourly.time, 1) AS n FROM weather_pulls)
    WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, latitude, longitude, observed_at ORDER BY fetched_at DESC, pull_id DESC, n DESC
    ) = 1
)
SELECT latitude, longitude, observed_at, w.feed IS NOT NULL AS has_weather, a.feed IS NOT NULL AS has_air,
    w.temperature_c, w.precipitation_mm, w.wind_speed, w.wind_gusts, w.weather_code, a.pm2_5, a.ozone
FROM (FROM entries WHERE feed = 'weather') AS w
FULL JOIN (FROM entries WHERE feed = 'air') AS a USING (latitude, longitude, observed_at)
