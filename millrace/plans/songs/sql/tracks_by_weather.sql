SELECT weather_main, count(*) AS track_count, count(listeners) AS tracks_with_listeners
FROM {{rows song_dataset_build}}
GROUP BY ALL
