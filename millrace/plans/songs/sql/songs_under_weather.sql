SELECT DISTINCT song_title, artist, city, temperature FROM {{rows song_stream_dedup}} WHERE weather_main = 'Clouds'
