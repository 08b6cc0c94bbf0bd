WITH video_days AS (
    SELECT event_id, video_id, CAST(published_at AS DATE) - event_date AS day, count(*) AS said,
        count(*) FILTER (sentiment_score > 0.5) AS positive, count(*) FILTER (sentiment_score < -0.5) AS negative,
        sum(like_count) AS likes, avg(sentiment_score) AS mood
    FROM {{rows sport_events_load}}
    JOIN {{rows event_videos}} USING (event_id)
    JOIN {{rows comments_load}} USING (video_id)
    WHERE event_date BETWEEN '2025-02-15' AND '2025-05-16' AND day BETWEEN 0 AND 14
    GROUP BY ALL
)
SELECT event_id, day, count(*) AS videos, CAST(sum(said) AS BIGINT) AS comments,
    100 * sum(positive) / sum(said) AS positive_percent, 100 * sum(negative) / sum(said) AS negative_percent,
    sum(likes) / sum(said) AS avg_likes, avg(mood) AS avg_sentiment
FROM video_days
GROUP BY ALL
