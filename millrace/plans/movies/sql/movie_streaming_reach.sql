SELECT avg(nullif(len(streaming_sources), 0)) AS avg_platforms
FROM {{rows movies_load}}
WHERE movie_group = 'Now Playing' AND release_date >= '2024-05-16'
