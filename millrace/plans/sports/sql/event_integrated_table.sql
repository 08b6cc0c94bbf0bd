WITH filmed AS (
    SELECT event_id, list(video_id ORDER BY video_id) AS ids, count(*) AS videos, sum(view_count) AS views,
        sum(like_count) AS likes, sum(comment_count) AS comments
    FROM {{rows event_videos}} JOIN {{rows latest_video_metrics}} USING (video_id)
    GROUP BY ALL
)
SELECT event_id, event_date, coalesce(ids, []) AS video_ids, coalesce(videos, 0) AS video_count,
    CAST(coalesce(views, 0) AS BIGINT) AS total_views, CAST(coalesce(likes, 0) AS BIGINT) AS total_likes,
    CAST(coalesce(comments, 0) AS BIGINT) AS total_comments, coalesce(avg_pre_interest, 0) AS avg_pre_interest,
    coalesce(avg_post_interest, 0) AS avg_post_interest, coalesce(peak_interest, 0) AS peak_interest, peak_date,
    if(videos > 0 AND peak_interest > 0, 0.5 * peak_interest / 100 + 0.5 * log10(views + 1) / 6, 0) AS engagement_score
FROM {{rows sport_events_load}}
LEFT JOIN filmed USING (event_id)
LEFT JOIN {{rows event_week_interest}} USING (event_id)
