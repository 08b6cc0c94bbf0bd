WITH clubs AS (
    SELECT league, team_name, goals_for >= quantile_cont(goals_for, 0.75) OVER (PARTITION BY league) AS attacks,
        goals_against <= quantile_cont(goals_against, 0.25) OVER (PARTITION BY league) AS defends
    FROM {{rows club_seasons}} WHERE season = 2023
),
games AS (
    SELECT r->>'$.competition.name' AS league, r->>'status' AS status,
        CAST({{instant r->>'$.season.startDate'}} AS DATE) AS started, r->>'$.homeTeam.name' AS host,
        r->>'$.awayTeam.name' AS guest, {{whole r->>'$.score.fullTime.home'}} AS home,
        {{whole r->>'$.score.fullTime.away'}} AS away
    FROM {{files matches}}, {{each doc->'matches'}} AS matches(r, n)
    WHERE (r->>'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r->>'id' ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
)
SELECT league, count(*) AS match_count, avg(home) AS avg_home_goals, avg(away) AS avg_away_goals,
    avg(home + away) AS avg_total_goals
FROM games
WHERE status = 'FINISHED' AND started BETWEEN '2023-08-01' AND '2024-07-31'
    AND EXISTS (FROM clubs WHERE clubs.league = games.league AND team_name = host AND attacks)
    AND EXISTS (FROM clubs WHERE clubs.league = games.league AND team_name = guest AND defends)
GROUP BY ALL
