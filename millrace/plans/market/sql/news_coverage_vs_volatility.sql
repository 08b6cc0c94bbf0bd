SELECT ticker, company, count(*) AS article_count, daily_range, volume, percent_change
FROM {{rows market_news_load}} JOIN {{rows yesterdays_bars}} USING (ticker)
WHERE CAST(published_at AS DATE) = '2025-05-15'
GROUP BY ALL
ORDER BY article_count DESC, ticker, company
LIMIT 10
