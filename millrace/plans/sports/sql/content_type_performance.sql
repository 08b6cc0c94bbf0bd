SELECT content_type,
    CASE WHEN abs(home_score - away_score) >= 3 THEN 'Blowout' WHEN abs(home_score - away_score) <= 1 THEN 'Close Game'
        ELSE 'Standard Game' END AS game_type,
    CASE WHEN home_score > away_score THEN 'Home Win' WHEN home_score < away_score THEN 'Away Win'
        ELSE 'Draw' END AS result_type,
    count(DISTINCT video_id) AS num_videos, avg(view_count) AS avg_views, avg(engagement_rate) AS avg_engagement_rate,
    avg(view_count / nullif(snapshot_date - published, 0)) AS avg_views_per_day,
    avg(view_count) FILTER (published - event_date <= 1) AS avg_views_first_day,
    avg_engagement_rate * log10(avg_views + 1) AS popularity_index,
    avg_views_per_day / nullif(avg_views_first_day, 0) AS content_longevity
FROM {{rows event_videos}}
JOIN {{rows sport_events_load}} USING (event_id)
JOIN (SELECT *, CAST(published_at AS DATE) AS published FROM {{rows videos_load}}) USING (video_id)
JOIN {{rows latest_video_metrics}} USING (video_id)
WHERE event_date BETWEEN '2024-11-17' AND '2025-05-16' AND published BETWEEN '2024-11-17' AND '2025-05-16'
    AND published - event_date BETWEEN 0 AND 14
GROUP BY content_type, game_type, result_type
HAVING num_videos >= 5
