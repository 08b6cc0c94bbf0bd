SELECT category, source, count(*) AS article_count
FROM {{rows market_news_load}}
GROUP BY category, source
QUALIFY row_number() OVER (PARTITION BY category ORDER BY article_count DESC, source NULLS FIRST) = 1
