SELECT title, title_score AS title_sentiment, published_at
FROM {{rows scored_articles}}
WHERE CAST(published_at AS DATE) BETWEEN '2025-05-09' AND '2025-05-16'
ORDER BY title_score, published_at DESC, title
LIMIT 2
