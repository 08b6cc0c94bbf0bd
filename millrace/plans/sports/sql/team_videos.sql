SELECT video_id, team_id
FROM {{rows videos_load}} JOIN {{rows sport_teams_load}} ON contains(lower(title), lower(team_name))
