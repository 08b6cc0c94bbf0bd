WITH days AS (
    SELECT video_id, CAST(fetched_at AS DATE) AS snapshot_date,
        {{whole coalesce(stats.view_count, '0')}} AS view_count,
        {{whole coalesce(stats.like_count, '0')}} AS like_count,
        {{whole coalesce(stats.dislike_count, '0')}} AS dislike_count,
        {{whole coalesce(stats.comment_count, '0')}} AS comment_count
    FROM video_snapshots
    WHERE video_id <> '' AND view_count + like_count + dislike_count + comment_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_date ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT *, if(view_count > 0, (like_count + dislike_count + comment_count) / view_count, 0) AS engagement_rate,
    coalesce(view_count - lag(view_count) OVER history, 0) AS daily_views,
    coalesce(like_count - lag(like_count) OVER history, 0) AS daily_likes,
    coalesce(comment_count - lag(comment_count) OVER history, 0) AS daily_comments
FROM days
WINDOW history AS (PARTITION BY video_id ORDER BY snapshot_date)
