SELECT source, CAST(published_at AS DATE) AS date, count(*) AS article_count,
    round(avg(title_score), 12) AS avg_title_sentiment, round(avg(description_score), 12) AS avg_description_sentiment,
    round(stddev_samp(title_score), 12) AS title_sentiment_stddev
FROM {{rows scored_articles}}
GROUP BY ALL
