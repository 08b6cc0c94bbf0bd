SELECT id_event AS event_id, str_event AS event_name,
    TRY_CAST(regexp_extract(date_event, '^\d{4}-\d\d-\d\d$') AS DATE) AS event_date,
    if(regexp_full_match(str_time, '\d\d:\d\d(:\d\d)?'), {{instant date_event || ' ' || str_time}}, NULL)
        AS event_timestamp,
    id_league AS league_id, str_league AS league_name, id_home_team AS home_team_id, str_home_team AS home_team_name,
    id_away_team AS away_team_id, str_away_team AS away_team_name,
    {{whole int_home_score}} AS home_score, {{whole int_away_score}} AS away_score
FROM sport_events
WHERE id_event <> '' AND str_event <> '' AND event_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_event ORDER BY fetched_at DESC, record_id DESC) = 1
