WITH fixtures AS (SELECT * FROM {{rows sport_events_load}} WHERE event_date BETWEEN '2025-02-15' AND '2025-05-16'),
filmed AS (
    SELECT event_id, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views,
        avg(engagement_rate) AS avg_engagement_rate
    FROM fixtures
    JOIN {{rows event_videos}} USING (event_id)
    JOIN {{rows videos_load}} USING (video_id)
    JOIN {{rows latest_video_metrics}} USING (video_id)
    WHERE CAST(published_at AS DATE) - event_date BETWEEN 0 AND 7
    GROUP BY ALL
)
SELECT event_id,
    CASE WHEN home_score > away_score THEN home_team_name WHEN away_score > home_score THEN away_team_name
        ELSE 'Draw' END AS winner,
    avg_pre_interest, event_day_interest, avg_post_interest, peak_interest, coalesce(videos, 0) AS video_count,
    total_views, avg_engagement_rate,
    0.5 * peak_interest / 100 + 0.3 * log10(total_views + 1) / 8 + 0.2 * avg_engagement_rate AS impact_score
FROM fixtures LEFT JOIN {{rows event_week_interest}} USING (event_id) LEFT JOIN filmed USING (event_id)
ORDER BY impact_score DESC NULLS LAST, event_id
LIMIT 50
