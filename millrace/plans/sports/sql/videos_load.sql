SELECT video_id, snippet.channel_id, snippet.title, {{instant snippet.published_at}} AS published_at,
    if(duration <> '',
        3600 * coalesce({{whole regexp_extract(clock, '(\d+)H', 1)}}, 0)
        + 60 * coalesce({{whole regexp_extract(clock, '(\d+)M', 1)}}, 0)
        + coalesce({{whole regexp_extract(clock, '(\d+)S', 1)}}, 0), NULL) AS duration_seconds,
    CASE
        WHEN regexp_matches(words, 'highlight|best moments') THEN 'highlight'
        WHEN regexp_matches(words, 'full game|full match|complete') THEN 'full_game'
        WHEN regexp_matches(words, 'interview|press|conference') THEN 'interview'
        WHEN regexp_matches(words, 'analysis|breakdown|review') THEN 'analysis'
        WHEN regexp_matches(words, 'preview|upcoming|before') THEN 'preview'
        ELSE 'unknown'
    END AS content_type,
    nullif([tag FOR tag IN snippet.tags IF regexp_matches(lower(tag),
        'sport|football|soccer|basketball|baseball|tennis|golf|rugby|cricket|hockey|league|championship|'
        || 'tournament|match|game|highlight|goal|score|win')], []) AS sports_tags
FROM (
    SELECT *, split_part(duration, 'T', 2) AS clock, lower(concat(snippet.title, '|', snippet.description)) AS words
    FROM video_snapshots
)
WHERE video_id <> '' AND snippet.title <> ''
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
