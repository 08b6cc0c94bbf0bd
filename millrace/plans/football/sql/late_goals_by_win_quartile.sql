SELECT league, win_quartile, count(*) AS team_count,
    avg(100 * [entry.total FOR entry IN goal_minutes IF entry.segment = '76-90'][1] / goals_for)
        AS avg_late_goal_percent
FROM (
    SELECT *, ntile(4) OVER (PARTITION BY league ORDER BY wins DESC NULLS LAST, team_id) AS win_quartile
    FROM {{rows club_seasons}}
    WHERE season = 2023 AND played > 0 AND goals_for > 0
)
WHERE win_quartile IN (1, 4)
GROUP BY ALL
