SELECT song_title, artist, count(DISTINCT (city, temperature, weather_main, ingested_at)) AS play_count
FROM {{rows song_stream_dedup}}
GROUP BY ALL
ORDER BY play_count DESC, song_title, artist NULLS FIRST
LIMIT 5
