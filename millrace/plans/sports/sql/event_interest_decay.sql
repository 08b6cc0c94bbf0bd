WITH searched AS (
    SELECT event_id, date, day, avg(interest_score) AS interest
    FROM {{rows event_scores}} WHERE day BETWEEN 0 AND 30 GROUP BY ALL
),
watched AS (
    SELECT event_id, snapshot_date AS date, CAST(sum(daily_views) AS BIGINT) AS views
    FROM {{rows event_videos}} JOIN {{rows video_metrics_load}} USING (video_id) GROUP BY ALL
),
days AS (SELECT * FROM searched LEFT JOIN watched USING (event_id, date)),
starts AS (
    SELECT event_id, interest AS event_day_interest, views AS event_day_views
    FROM days WHERE day = 0 AND views IS NOT NULL
)
SELECT event_id, event_day_interest, event_day_views,
    min(day) FILTER (day > 0 AND interest <= event_day_interest / 2) AS interest_half_life_days,
    min(day) FILTER (day > 0 AND views <= event_day_views / 2) AS views_half_life_days,
    max(interest) FILTER (day = 7) / nullif(event_day_interest, 0) AS interest_retention_7d,
    max(views) FILTER (day = 7) / nullif(event_day_views, 0) AS views_retention_7d,
    list(struct_pack(day, interest, views) ORDER BY day) AS daily_metrics
FROM days JOIN starts USING (event_id)
GROUP BY event_id, event_day_interest, event_day_views
