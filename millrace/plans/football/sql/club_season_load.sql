SELECT * EXCLUDE (main_formation_games) FROM {{rows club_seasons}}
