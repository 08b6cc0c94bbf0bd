SELECT query, categories, time_active_minutes, search_volume, start_date
FROM {{rows market_searches_load}}
WHERE CAST(start_date AS DATE) = '2025-05-16' AND time_active_minutes IS NOT NULL
ORDER BY time_active_minutes, start_date, query NULLS FIRST, search_volume NULLS FIRST, categories
LIMIT 1
