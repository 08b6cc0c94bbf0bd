SELECT searches.file_id, query, ticker, category AS stock_category, percent_change
FROM {{rows market_searches_load}} AS searches
JOIN {{rows yesterdays_bars}} ON list_contains([lower(trim(name)) FOR name IN categories], lower(category))
WHERE CAST(start_date AS DATE) = '2025-05-16'
