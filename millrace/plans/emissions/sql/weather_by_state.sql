SELECT lower(r->>'state') AS state, avg({{number r->>'$.weather.main.temp'}}) AS avg_temp,
    count(*) FILTER ((r->>'$.weather.weather[0].main') = 'Clear') AS clear_readings
FROM {{files state_weather}}, {{each doc}} AS records(r, n)
GROUP BY ALL
