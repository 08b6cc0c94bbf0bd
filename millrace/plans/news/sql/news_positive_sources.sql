SELECT source, count(*) AS article_count, round(avg(title_score), 12) AS avg_title_sentiment,
    round(avg(description_score), 12) AS avg_description_sentiment
FROM {{rows scored_articles}}
GROUP BY ALL
ORDER BY avg_title_sentiment DESC, source
LIMIT 10
