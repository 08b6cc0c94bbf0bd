WITH searched AS (
    SELECT event_id, date, day, avg(interest_score) AS interest
    FROM {{rows event_scores}} WHERE day BETWEEN 0 AND 30 GROUP BY ALL
),
published AS (
    SELECT event_id, CAST(published_at AS DATE) AS date, count(*) AS videos
    FROM {{rows event_videos}} JOIN {{rows videos_load}} USING (video_id) GROUP BY ALL
),
watched AS (
    SELECT event_id, snapshot_date AS date, CAST(sum(daily_views) AS BIGINT) AS views,
        CAST(sum(daily_likes) AS BIGINT) AS likes
    FROM {{rows event_videos}} JOIN {{rows video_metrics_load}} USING (video_id) GROUP BY ALL
)
SELECT event_id, day, interest, coalesce(videos, 0) AS new_videos, views, likes
FROM searched
LEFT JOIN published USING (event_id, date)
LEFT JOIN watched USING (event_id, date)
