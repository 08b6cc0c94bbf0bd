SELECT song_title, artist, max(listeners) AS listeners
FROM {{rows song_dataset_build}}
GROUP BY ALL
ORDER BY listeners DESC NULLS LAST, song_title NULLS FIRST, artist NULLS FIRST
LIMIT 5
