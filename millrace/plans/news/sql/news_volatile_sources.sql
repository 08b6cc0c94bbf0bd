SELECT source, round(stddev_samp(title_score), 12) AS title_sentiment_stddev,
    round(stddev_samp(description_score), 12) AS description_sentiment_stddev
FROM {{rows scored_articles}}
GROUP BY ALL
ORDER BY title_sentiment_stddev DESC NULLS LAST, source
LIMIT 3
