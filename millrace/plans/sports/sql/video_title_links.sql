SELECT video_id, 'team' AS link_type, team_id AS target_id FROM {{rows team_videos}}
UNION ALL
SELECT video_id, 'event', event_id FROM {{rows event_videos}}
