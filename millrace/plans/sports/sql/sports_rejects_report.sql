WITH checked AS (
    SELECT 'events' AS dataset, record_id AS source_id, CAST(1 AS BIGINT) AS position,
        [if(id_event <> '', NULL, 'event_id'), if(str_event <> '', NULL, 'event_name'),
            if(date_event <> '', NULL, 'event_date')] AS missing,
        if(TRY_CAST(regexp_extract(date_event, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL,
            'Invalid date format: ' || date_event, NULL) AS fault
    FROM sport_events
    UNION ALL
    SELECT 'teams', file_id, n,
        [if((r->>'idTeam') <> '', NULL, 'team_id'), if((r->>'strTeam') <> '', NULL, 'team_name')], NULL
    FROM {{files teams}}, {{each doc->'teams'}} AS teams(r, n)
    WHERE json_type(r) = 'OBJECT'
    UNION ALL
    SELECT 'videos', snapshot_id, 1,
        [if(video_id <> '', NULL, 'video_id'), if(snippet.title <> '', NULL, 'title')], NULL
    FROM video_snapshots
    UNION ALL
    SELECT 'video_metrics', snapshot_id, 1, [if(video_id <> '', NULL, 'video_id')],
        'Invalid numeric value for ' || coalesce(
            if({{whole stats.view_count}} IS NULL, 'view_count: ' || stats.view_count, NULL),
            if({{whole stats.like_count}} IS NULL, 'like_count: ' || stats.like_count, NULL),
            if({{whole stats.dislike_count}} IS NULL, 'dislike_count: ' || stats.dislike_count, NULL),
            if({{whole stats.comment_count}} IS NULL, 'comment_count: ' || stats.comment_count, NULL)
        )
    FROM video_snapshots
)
SELECT dataset, source_id, position,
    coalesce('Missing required fields: ' || nullif(array_to_string(missing, ', '), ''), fault) AS reason
FROM checked
WHERE reason IS NOT NULL
