SELECT weather_main, CAST(sum(count(*)) OVER weather AS BIGINT) AS play_count, count(*) OVER weather AS unique_songs,
    song_title AS top_title, artist AS top_artist, count(*) AS top_plays
FROM {{rows song_stream_dedup}}
GROUP BY weather_main, song_title, artist
WINDOW weather AS (PARTITION BY weather_main)
QUALIFY row_number() OVER (PARTITION BY weather_main ORDER BY top_plays DESC, song_title, artist NULLS FIRST) = 1
