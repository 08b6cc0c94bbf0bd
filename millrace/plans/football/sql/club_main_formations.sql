SELECT league, team_id, team_name, main_formation, main_formation_games, played,
    100 * main_formation_games / played AS main_formation_percent, 100 * wins / played AS win_percent
FROM {{rows club_seasons}}
WHERE season = 2023 AND played > 0 AND main_formation_games IS NOT NULL
