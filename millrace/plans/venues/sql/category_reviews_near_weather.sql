WITH forecasts AS (
    SELECT {{number doc->>'$.city.coord.lat'}} AS lat, {{number doc->>'$.city.coord.lon'}} AS lon,
        {{number r->>'$.main.temp'}} AS temperature
    FROM {{files forecasts}}, {{each doc->'list'}} AS forecasts(r, n)
)
SELECT category, temperature, count(*) AS num_businesses, avg(review_count) AS avg_review_count
FROM {{rows category_entries}}
LEFT JOIN forecasts ON abs(latitude - lat) < 0.1 AND abs(longitude - lon) < 0.1
GROUP BY ALL
HAVING num_businesses >= 3
ORDER BY avg_review_count DESC NULLS LAST, num_businesses DESC, category, temperature NULLS FIRST
LIMIT 10
