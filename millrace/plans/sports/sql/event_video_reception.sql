WITH received AS (
    SELECT event_id, video_id, count(*) AS said, avg(like_count) AS avg_comment_likes,
        round(avg(sentiment_score), 12) AS avg_sentiment, round(stddev_samp(sentiment_score), 12) AS sentiment_stddev,
        count(*) FILTER (sentiment_score > 0.5) AS positive, count(*) FILTER (sentiment_score < -0.5) AS negative
    FROM {{rows sport_events_load}}
    JOIN {{rows event_videos}} USING (event_id)
    JOIN {{rows comments_load}} USING (video_id)
    WHERE event_date BETWEEN '2025-02-15' AND '2025-05-16' AND CAST(published_at AS DATE) - event_date BETWEEN 0 AND 14
    GROUP BY ALL
)
SELECT event_id, video_id, content_type, view_count, like_count, said AS comment_count, avg_comment_likes,
    avg_sentiment, sentiment_stddev, positive AS positive_comments, said - positive - negative AS neutral_comments,
    negative AS negative_comments,
    CAST(floor(100 * positive / said + 0.5) AS INT) || '% pos, '
        || CAST(floor(100 * negative / said + 0.5) AS INT) || '% neg' AS sentiment_breakdown
FROM received
JOIN {{rows videos_load}} USING (video_id)
LEFT JOIN {{rows latest_video_metrics}} USING (video_id)
