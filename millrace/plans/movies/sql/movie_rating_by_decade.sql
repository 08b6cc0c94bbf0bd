SELECT if(year(release_date) >= 1970, least(year(release_date) // 10 * 10, 2020) || 's', 'Other') AS decade,
    count(*) AS movie_count, avg(imdb_rating) AS avg_imdb_rating
FROM {{rows movies_load}}
WHERE movie_group = 'Top Rated' AND imdb_rating IS NOT NULL
GROUP BY ALL
