WITH searched AS (
    SELECT related_team_id AS team_id, region, date AS snapshot_date, avg(interest_score) AS interest
    FROM {{rows search_interest_load}}
    WHERE kind = 'by_region' AND date BETWEEN '2025-02-15' AND '2025-05-16'
    GROUP BY ALL
),
markets AS (
    SELECT team_id, searched.region, if(searched.region = country, 'Home', 'Away') AS market_type,
        count(DISTINCT video_id) AS total_videos, avg(interest) AS avg_interest,
        sum(view_count) / total_videos AS avg_views_per_video,
        100 * sum(like_count + comment_count) / nullif(sum(view_count), 0) AS engagement_rate
    FROM searched
    JOIN {{rows sport_teams_load}} USING (team_id)
    JOIN {{rows team_videos}} USING (team_id)
    JOIN {{rows videos_load}} USING (video_id)
    JOIN {{rows video_metrics_load}} USING (video_id, snapshot_date)
    WHERE CAST(published_at AS DATE) BETWEEN '2025-02-15' AND '2025-05-16'
    GROUP BY team_id, searched.region, market_type
    HAVING total_videos >= 5
)
SELECT *,
    avg_interest / nullif(max(avg_interest) FILTER (market_type = 'Home') OVER (PARTITION BY team_id), 0)
        AS affinity_factor
FROM markets
