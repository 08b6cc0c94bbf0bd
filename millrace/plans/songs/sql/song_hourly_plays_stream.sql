SELECT city, date_trunc('hour', minute) AS window_start, count(*) AS play_count
FROM (
    SELECT DISTINCT song_title, artist, city, date_trunc('minute', ingested_at) AS minute
    FROM {{rows song_stream_dedup}}
)
GROUP BY ALL
