SELECT league, row_number() OVER (PARTITION BY league ORDER BY wins DESC NULLS LAST, team_id) AS place, team_name,
    wins, played, goals_per_game, goals_against / nullif(played, 0) AS conceded_per_game
FROM {{rows club_seasons}}
WHERE season = 2023
QUALIFY place <= 5
