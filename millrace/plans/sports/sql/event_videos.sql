SELECT video_id, event_id
FROM {{rows videos_load}}
JOIN {{rows sport_events_load}}
    ON contains(lower(title), lower(home_team_name)) AND contains(lower(title), lower(away_team_name))
WHERE home_team_name <> '' AND away_team_name <> ''
