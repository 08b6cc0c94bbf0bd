SELECT weather_main, count(*) AS repeated_songs
FROM (SELECT weather_main, song_title, artist FROM {{rows song_stream_dedup}} GROUP BY ALL HAVING count(*) > 1)
GROUP BY ALL
