WITH said AS (
    SELECT event_id, video_id, CAST(published_at AS DATE) - event_date AS day, sentiment_score AS score
    FROM {{rows sport_events_load}}
    JOIN {{rows event_videos}} USING (event_id)
    JOIN {{rows comments_load}} USING (video_id)
    WHERE event_date BETWEEN '2025-02-15' AND '2025-05-16' AND day BETWEEN 0 AND 14
),
moods AS (
    SELECT event_id, avg(mood) AS avg_sentiment
    FROM (SELECT event_id, video_id, day, avg(score) AS mood FROM said GROUP BY ALL) GROUP BY ALL
),
busiest AS (
    SELECT event_id, list(video_id ORDER BY comments DESC, video_id)[:10] AS top_videos
    FROM (SELECT event_id, video_id, count(*) AS comments FROM said GROUP BY ALL) GROUP BY ALL
)
SELECT event_id, count(DISTINCT video_id) AS total_videos, count(*) AS total_comments,
    count(*) FILTER (score > 0.5) AS positive_comments, count(*) FILTER (abs(score) <= 0.5) AS neutral_comments,
    count(*) FILTER (score < -0.5) AS negative_comments, avg_sentiment,
    count(*) FILTER (day <= 1) / total_comments AS first_day_ratio,
    log10(total_comments + 1) * (avg_sentiment + 1) AS emotion_index, top_videos
FROM said JOIN moods USING (event_id) JOIN busiest USING (event_id)
GROUP BY event_id, avg_sentiment, top_videos
HAVING total_comments >= 100
