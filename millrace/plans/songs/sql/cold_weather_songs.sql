SELECT DISTINCT song_title, artist, city, temperature, weather_main
FROM {{rows song_stream_dedup}}
WHERE temperature < 50
