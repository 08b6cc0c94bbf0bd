SELECT movie_group, genre, count(*) AS genre_count, count(awards) AS award_count, avg(imdb_rating) AS avg_imdb_rating,
    avg(nullif(len(streaming_sources), 0)) FILTER (release_date >= '2024-05-16') AS avg_platforms
FROM {{rows movies_load}}, unnest(genres) AS listed(genre)
GROUP BY ALL
