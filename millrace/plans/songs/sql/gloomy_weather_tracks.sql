SELECT track_number, song_title, artist, city, temperature_f, weather_main, (temperature_f < 50) IS TRUE AS is_cold,
    (weather_main ILIKE '%clouds%') IS TRUE AS is_overcast
FROM {{rows song_dataset_build}}
WHERE is_cold OR is_overcast
