SELECT event_id, date, date - event_date AS day, keyword, interest_score
FROM {{rows sport_events_load}}
JOIN {{rows search_interest_load}}
    ON related_event_id = event_id OR related_team_id = home_team_id OR related_team_id = away_team_id
WHERE kind = 'over_time'
